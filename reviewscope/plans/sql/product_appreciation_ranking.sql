-- All products by the mean helpfulness ratio of their reviews, rounded to 6 places descending,
-- then product id descending, NULLs last.
WITH p AS (
  SELECT product_id,
         sum(CASE WHEN helpful_den IS NULL OR helpful_den = 0 THEN 0.0
                  ELSE helpful_num::DOUBLE / helpful_den END) / count(*) AS appreciation
  FROM reviews GROUP BY product_id)
SELECT row_number() OVER (ORDER BY round(appreciation, 6) DESC NULLS LAST, product_id DESC NULLS LAST) AS position,
       product_id, appreciation
FROM p
