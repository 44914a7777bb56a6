-- User pairs sharing at least 3 liked products, with the shared products.
WITH likes AS (
  SELECT DISTINCT user_id, product_id FROM reviews
  WHERE score >= 4 AND user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.user_id AS user_a, b.user_id AS user_b, list_sort(list(a.product_id)) AS products
FROM likes a JOIN likes b ON a.product_id = b.product_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id HAVING count(*) >= 3
