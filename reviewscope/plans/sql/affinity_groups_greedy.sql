-- Greedy candidate groups kept in seed order unless they overlap a group kept before (a recursive
-- walk over the candidates carrying the users taken so far).
WITH RECURSIVE likes AS (
  SELECT DISTINCT user_id, product_id FROM reviews
  WHERE score >= 4 AND user_id IS NOT NULL AND product_id IS NOT NULL),
pairs AS (
  SELECT a.user_id AS u, b.user_id AS v, list_sort(list(a.product_id)) AS p
  FROM likes a JOIN likes b ON a.product_id = b.product_id AND a.user_id < b.user_id
  GROUP BY a.user_id, b.user_id HAVING count(*) >= 3),
ordered AS (SELECT u, v, p, row_number() OVER (PARTITION BY u ORDER BY v) AS k FROM pairs),
walk(u, k, members, common) AS (
  SELECT u, k, [u, v], p FROM ordered WHERE k = 1
  UNION ALL
  SELECT w.u, o.k,
         CASE WHEN len(list_intersect(w.common, o.p)) >= 3 THEN list_append(w.members, o.v) ELSE w.members END,
         CASE WHEN len(list_intersect(w.common, o.p)) >= 3 THEN list_intersect(w.common, o.p) ELSE w.common END
  FROM walk w JOIN ordered o ON o.u = w.u AND o.k = w.k + 1),
cands AS (
  SELECT u AS seed, list_sort(members) AS users, list_sort(common) AS products
  FROM walk QUALIFY k = max(k) OVER (PARTITION BY u)),
numbered AS (SELECT *, row_number() OVER (ORDER BY seed) AS n FROM cands),
pick(n, seed, users, products, taken, kept) AS (
  SELECT n, seed, users, products, users, TRUE FROM numbered WHERE n = 1
  UNION ALL
  SELECT c.n, c.seed, c.users, c.products,
         CASE WHEN list_has_any(p.taken, c.users) THEN p.taken ELSE list_concat(p.taken, c.users) END,
         NOT list_has_any(p.taken, c.users)
  FROM pick p JOIN numbered c ON c.n = p.n + 1),
groups AS (SELECT seed, users, products FROM pick WHERE kept)
SELECT row_number() OVER (ORDER BY seed) AS position, seed, users, products FROM groups
