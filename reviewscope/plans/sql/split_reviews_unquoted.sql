-- Export lines split at every comma, quotes ignored, header lines kept.
WITH lines AS (
  SELECT CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\r$', '') END AS l
  FROM review_lines),
split AS (SELECT string_split(l, ',') AS f FROM lines WHERE l <> '')
SELECT CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id, nullif(f[2], '') AS product_id, nullif(f[3], '') AS user_id, nullif(f[4], '') AS profile_name, CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS helpful_num, CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS helpful_den, CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END AS score, CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS time, nullif(f[9], '') AS summary, nullif(f[10], '') AS text FROM split
