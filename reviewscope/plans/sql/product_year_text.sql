-- Each UTC year and product's texts, sorted and joined with one space.
WITH keyed AS (SELECT *, year(make_timestamp(time * 1000000)) AS year FROM reviews WHERE product_id IS NOT NULL AND time IS NOT NULL)
SELECT year::INTEGER AS year, product_id,
       CASE WHEN count(text) > 0 THEN array_to_string(list_sort(list(text) FILTER (WHERE text IS NOT NULL)), ' ') END AS text
FROM keyed GROUP BY year, product_id
