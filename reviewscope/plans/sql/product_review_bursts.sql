-- Each product's 30 days with the most reviews, and the mean scores in and outside them.
WITH r AS (SELECT DISTINCT id, product_id, time, score FROM reviews WHERE product_id IS NOT NULL AND time IS NOT NULL),
spans AS (
  SELECT product_id, time, count(*) OVER w AS n, count(score) OVER w AS scored, sum(score) OVER w AS total
  FROM r WINDOW w AS (PARTITION BY product_id ORDER BY time RANGE BETWEEN CURRENT ROW AND 2591999 FOLLOWING)),
best AS (
  SELECT DISTINCT * FROM spans
  QUALIFY rank() OVER (PARTITION BY product_id ORDER BY n DESC, time) = 1)
SELECT product_id, count(*) AS review_count, any_value(b.time) AS burst_start, any_value(b.n) AS burst_reviews,
       avg(score) FILTER (r.time BETWEEN b.time AND b.time + 2591999) AS burst_score,
       avg(score) FILTER (r.time NOT BETWEEN b.time AND b.time + 2591999) AS other_score
FROM r JOIN best b USING (product_id) GROUP BY product_id
