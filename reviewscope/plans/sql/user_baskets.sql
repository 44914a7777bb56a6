-- Users with at least 3 liked products and their sorted basket.
WITH likes AS (
  SELECT DISTINCT user_id, product_id FROM reviews
  WHERE score >= 4 AND user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT user_id, list_sort(list(product_id)) AS products
FROM likes GROUP BY user_id HAVING count(*) >= 3
