-- Each liked product with its sorted fans.
WITH likes AS (
  SELECT DISTINCT user_id, product_id FROM reviews
  WHERE score >= 4 AND user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT product_id, list_sort(list(user_id)) AS users FROM likes GROUP BY product_id
