-- Review rows of each UTC year's top-10 products, with the year.
WITH keyed AS (SELECT *, year(make_timestamp(time * 1000000)) AS year FROM reviews WHERE product_id IS NOT NULL AND time IS NOT NULL),
counts AS (SELECT year, product_id, count(*) AS review_count FROM keyed GROUP BY year, product_id),
top AS (SELECT year, product_id FROM counts
        QUALIFY row_number() OVER (PARTITION BY year ORDER BY review_count DESC, product_id) <= 10)
SELECT k.id, k.product_id, k.user_id, k.profile_name, k.helpful_num, k.helpful_den, k.score, k.time,
       k.summary, k.text, k.year::INTEGER AS year
FROM keyed k JOIN top t ON t.year = k.year AND t.product_id = k.product_id
