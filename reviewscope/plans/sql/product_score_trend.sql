-- Mean score per product and UTC year, with the change since the product's previous year.
WITH y AS (
  SELECT product_id, year(make_timestamp(time * 1000000))::INTEGER AS year, count(*) AS review_count, avg(score) AS mean_score
  FROM reviews WHERE product_id IS NOT NULL AND time IS NOT NULL AND score IS NOT NULL GROUP BY ALL)
SELECT y.product_id, y.year, y.review_count, y.mean_score, p.year AS previous_year, y.mean_score - p.mean_score AS score_change
FROM y LEFT JOIN y p ON p.product_id = y.product_id
  AND p.year = (SELECT max(q.year) FROM y q WHERE q.product_id = y.product_id AND q.year < y.year)
