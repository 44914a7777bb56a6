-- Users of the vote extract ranked by appreciation (header lines dropped).
WITH votes AS (
  SELECT nullif(f[1], '') AS user_id, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS helpful_num, CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS helpful_den
  FROM (SELECT string_split(l, chr(9)) AS f
        FROM (SELECT regexp_replace(line, '\r$', '') AS l FROM vote_extract_lines)
        WHERE l <> '' AND l <> ('UserId' || chr(9) || 'HelpfulnessNumerator' || chr(9) || 'HelpfulnessDenominator'))),
u AS (
  SELECT user_id,
         sum(CASE WHEN helpful_den IS NULL OR helpful_den = 0 THEN 0.0
                  ELSE helpful_num::DOUBLE / helpful_den END) / count(*) AS appreciation
  FROM votes GROUP BY user_id)
SELECT row_number() OVER (ORDER BY round(appreciation, 6) DESC NULLS LAST, user_id DESC NULLS LAST) AS position,
       user_id, appreciation
FROM u
