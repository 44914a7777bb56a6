-- Word extract lines as (year, product_id, text).
WITH lines AS (SELECT regexp_replace(line, '\r$', '') AS l FROM word_extract_lines),
split AS (SELECT string_split(l, chr(9)) AS f FROM lines WHERE l <> '')
SELECT CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS year, nullif(f[2], '') AS product_id, nullif(f[3], '') AS text FROM split
