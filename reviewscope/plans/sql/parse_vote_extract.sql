-- Vote extract lines as (user_id, helpful_num, helpful_den), header lines removed.
WITH lines AS (SELECT regexp_replace(line, '\r$', '') AS l FROM vote_extract_lines),
split AS (SELECT string_split(l, chr(9)) AS f FROM lines WHERE l <> '' AND l <> ('UserId' || chr(9) || 'HelpfulnessNumerator' || chr(9) || 'HelpfulnessDenominator'))
SELECT nullif(f[1], '') AS user_id, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS helpful_num, CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS helpful_den FROM split
