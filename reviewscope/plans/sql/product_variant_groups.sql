-- Listings joined by chains of shared reviews; item_id is the smallest product reached.
WITH RECURSIVE posted AS (
  SELECT DISTINCT product_id, user_id, time, text FROM reviews WHERE product_id IS NOT NULL),
links AS (
  SELECT DISTINCT a.product_id AS a, b.product_id AS b
  FROM posted a JOIN posted b ON a.user_id = b.user_id AND a.time = b.time AND a.text = b.text
  WHERE a.text <> '' AND a.product_id <> b.product_id),
reached(a, b) AS (
  SELECT DISTINCT product_id, product_id FROM posted
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS product_id, min(b) AS item_id, count(*) AS listings FROM reached GROUP BY a
