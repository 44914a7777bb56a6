-- Per year of the word extract, the 10 products with most lines and their 5 most frequent words,
-- nested as one ranked list per product.
WITH rows AS (
  SELECT CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS year, nullif(f[2], '') AS product_id, nullif(f[3], '') AS text
  FROM (SELECT string_split(l, chr(9)) AS f
        FROM (SELECT regexp_replace(line, '\r$', '') AS l FROM word_extract_lines) WHERE l <> '')),
keyed AS (SELECT * FROM rows WHERE year IS NOT NULL AND product_id IS NOT NULL),
counts AS (SELECT year, product_id, count(*) AS review_count FROM keyed GROUP BY year, product_id),
top AS (SELECT year, product_id FROM counts
        QUALIFY row_number() OVER (PARTITION BY year ORDER BY review_count DESC, product_id) <= 10),
w AS (
  SELECT year, product_id, word FROM (
    SELECT k.year, k.product_id, unnest(regexp_split_to_array(k.text, '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+')) AS word
    FROM keyed k JOIN top t ON t.year = k.year AND t.product_id = k.product_id)
  WHERE length(word) >= 4),
wc AS (SELECT year, product_id, word, count(*) AS word_count FROM w GROUP BY year, product_id, word),
tw AS (SELECT *, row_number() OVER (PARTITION BY year, product_id ORDER BY word_count DESC, word) AS word_rank
       FROM wc QUALIFY word_rank <= 5)
SELECT year, product_id, list({'word': word, 'word_count': word_count} ORDER BY word_rank) AS words
FROM tw GROUP BY year, product_id
