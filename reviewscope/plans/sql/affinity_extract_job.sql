-- Taste groups of the score extract: distinct fan groups of product triples with every product all
-- members like, numbered by members then products.
WITH scores AS (
  SELECT nullif(f[1], '') AS product_id, nullif(f[2], '') AS user_id, CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS score
  FROM (SELECT string_split(l, chr(9)) AS f
        FROM (SELECT regexp_replace(line, '\r$', '') AS l FROM score_extract_lines) WHERE l <> '')),
likes AS (
  SELECT DISTINCT user_id, product_id FROM scores
  WHERE score >= 4 AND user_id IS NOT NULL AND product_id IS NOT NULL),
triples AS (
  SELECT list_sort(list(x.user_id)) AS users
  FROM likes x
  JOIN likes y ON y.user_id = x.user_id AND x.product_id < y.product_id
  JOIN likes z ON z.user_id = x.user_id AND y.product_id < z.product_id
  GROUP BY x.product_id, y.product_id, z.product_id HAVING count(*) >= 2),
groups AS (SELECT DISTINCT users FROM triples),
members AS (SELECT users, unnest(users) AS user_id FROM groups),
common AS (
  SELECT m.users, list_sort(list(l.product_id)) AS products
  FROM (SELECT m.users, l.product_id, count(*) AS n
        FROM members m JOIN likes l ON l.user_id = m.user_id
        GROUP BY m.users, l.product_id) l
  JOIN groups m ON m.users = l.users
  WHERE l.n = len(m.users)
  GROUP BY m.users)
SELECT row_number() OVER (ORDER BY users, products) AS position, users, products FROM common
