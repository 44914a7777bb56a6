-- Up to 10 related products each: at least 3 shared fans, most similar first.
WITH likes AS (
  SELECT DISTINCT user_id, product_id FROM reviews WHERE score >= 4 AND user_id IS NOT NULL AND product_id IS NOT NULL),
f AS (SELECT product_id, count(*) AS fans FROM likes GROUP BY product_id),
s AS (
  SELECT a.product_id, b.product_id AS related_id, count(*) AS shared_fans
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY ALL HAVING count(*) >= 3)
SELECT s.product_id, related_id, shared_fans, shared_fans / (f.fans + g.fans - shared_fans) AS similarity,
       row_number() OVER (PARTITION BY s.product_id ORDER BY shared_fans / (f.fans + g.fans - shared_fans) DESC, related_id) AS related_rank
FROM s JOIN f ON f.product_id = s.product_id JOIN f g ON g.product_id = related_id QUALIFY related_rank <= 10
