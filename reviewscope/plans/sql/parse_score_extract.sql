-- Score extract lines as (product_id, user_id, score).
WITH lines AS (SELECT regexp_replace(line, '\r$', '') AS l FROM score_extract_lines),
split AS (SELECT string_split(l, chr(9)) AS f FROM lines WHERE l <> '')
SELECT nullif(f[1], '') AS product_id, nullif(f[2], '') AS user_id, CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS score FROM split
