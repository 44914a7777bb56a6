-- Users grouped by identical signatures: liked products that some later user also likes.
WITH likes AS (
  SELECT DISTINCT user_id, product_id FROM reviews
  WHERE score >= 4 AND user_id IS NOT NULL AND product_id IS NOT NULL),
sig AS (
  SELECT a.user_id, list_sort(list(a.product_id)) AS products
  FROM likes a
  WHERE EXISTS (SELECT 1 FROM likes b WHERE b.product_id = a.product_id AND b.user_id > a.user_id)
  GROUP BY a.user_id HAVING count(*) >= 3),
grp AS (
  SELECT list_sort(list(user_id)) AS users, products FROM sig GROUP BY products HAVING count(*) >= 2)
SELECT row_number() OVER (ORDER BY users, products) AS position, users, products FROM grp
