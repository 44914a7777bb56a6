-- The 10 most-reviewed products of each UTC year.
WITH keyed AS (SELECT *, year(make_timestamp(time * 1000000)) AS year FROM reviews WHERE product_id IS NOT NULL AND time IS NOT NULL),
counts AS (SELECT year, product_id, count(*) AS review_count FROM keyed GROUP BY year, product_id)
SELECT year::INTEGER AS year, product_id, review_count,
       (row_number() OVER (PARTITION BY year ORDER BY review_count DESC, product_id))::INTEGER AS product_rank
FROM counts QUALIFY product_rank <= 10
