-- Log odds that a review without a score likes its product, by the words of scored reviews.
WITH r AS (SELECT DISTINCT id, score, text FROM reviews WHERE text IS NOT NULL),
w AS (SELECT id, score, unnest(regexp_split_to_array(text, '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+')) AS word FROM r),
n AS (
  SELECT word, count(*) FILTER (score >= 4) AS l, count(*) FILTER (score < 4) AS d
  FROM w WHERE score IS NOT NULL AND word <> '' GROUP BY word),
t AS (SELECT sum(l) AS l, sum(d) AS d, count(*) AS v FROM n),
k AS (SELECT word, ln((n.l + 1) / (t.l + t.v)) - ln((n.d + 1) / (t.d + t.v)) AS weight FROM n, t),
p AS (SELECT ln((count(*) FILTER (score >= 4) + 1) / (count(*) FILTER (score < 4) + 1)) AS prior FROM r),
s AS (SELECT id, sum(weight) AS total FROM w JOIN k USING (word) WHERE score IS NULL GROUP BY id)
SELECT r.id, prior + coalesce(total, 0) AS log_odds, prior + coalesce(total, 0) > 0 AS liked
FROM r CROSS JOIN p LEFT JOIN s ON s.id = r.id WHERE r.score IS NULL
