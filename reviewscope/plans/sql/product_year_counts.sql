-- Reviews per UTC year and product.
WITH keyed AS (SELECT *, year(make_timestamp(time * 1000000)) AS year FROM reviews WHERE product_id IS NOT NULL AND time IS NOT NULL)
SELECT year::INTEGER AS year, product_id, count(*) AS review_count FROM keyed GROUP BY year, product_id
