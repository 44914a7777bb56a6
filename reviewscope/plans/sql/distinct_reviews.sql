-- One row per written review, with all products it was posted under.
WITH r AS (SELECT DISTINCT * FROM reviews),
g AS (
  SELECT *, min(id) OVER (PARTITION BY user_id, time, text,
    CASE WHEN user_id IS NULL OR time IS NULL OR coalesce(text, '') = '' THEN id END) AS first_id FROM r),
m AS (
  SELECT first_id, list_sort(list(DISTINCT product_id) FILTER (product_id IS NOT NULL)) AS product_ids, count(*) AS copies
  FROM g GROUP BY first_id)
SELECT r.id, r.user_id, r.profile_name, r.helpful_num, r.helpful_den, r.score, r.time, r.summary, r.text,
       coalesce(m.product_ids, []) AS product_ids, m.copies
FROM m JOIN r ON r.id = m.first_id
