-- Occurrences of each 4+ character word per UTC year and product.
WITH keyed AS (SELECT *, year(make_timestamp(time * 1000000)) AS year FROM reviews WHERE product_id IS NOT NULL AND time IS NOT NULL),
words AS (SELECT year, product_id, unnest(regexp_split_to_array(text, '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+')) AS word FROM keyed)
SELECT year::INTEGER AS year, product_id, word, count(*) AS word_count
FROM words WHERE length(word) >= 4 GROUP BY year, product_id, word
