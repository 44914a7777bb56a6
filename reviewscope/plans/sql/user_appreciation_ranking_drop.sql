-- Appreciation ranking over reviews whose two vote counts are both present.
WITH u AS (
  SELECT user_id,
         avg(CASE WHEN helpful_den = 0 THEN 0.0 ELSE helpful_num::DOUBLE / helpful_den END) AS appreciation
  FROM reviews WHERE helpful_num IS NOT NULL AND helpful_den IS NOT NULL GROUP BY user_id)
SELECT row_number() OVER (ORDER BY round(appreciation, 6) DESC NULLS LAST, user_id DESC NULLS LAST) AS position,
       user_id, appreciation
FROM u
