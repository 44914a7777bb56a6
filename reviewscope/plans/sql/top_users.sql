-- The 20 most appreciated users.
WITH u AS (
  SELECT user_id,
         sum(CASE WHEN helpful_den IS NULL OR helpful_den = 0 THEN 0.0
                  ELSE helpful_num::DOUBLE / helpful_den END) / count(*) AS appreciation
  FROM reviews GROUP BY user_id),
r AS (
  SELECT row_number() OVER (ORDER BY round(appreciation, 6) DESC NULLS LAST, user_id DESC NULLS LAST) AS position,
         user_id, appreciation FROM u)
SELECT * FROM r WHERE position <= 20
