-- The 5 most frequent 4+ character words of every product in every UTC year.
WITH keyed AS (SELECT *, year(make_timestamp(time * 1000000)) AS year FROM reviews WHERE product_id IS NOT NULL AND time IS NOT NULL),
words AS (SELECT year, product_id, unnest(regexp_split_to_array(text, '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+')) AS word FROM keyed),
wc AS (SELECT year, product_id, word, count(*) AS word_count FROM words WHERE length(word) >= 4
       GROUP BY year, product_id, word)
SELECT year::INTEGER AS year, product_id, word, word_count,
       (row_number() OVER (PARTITION BY year, product_id ORDER BY word_count DESC, word))::INTEGER AS word_rank
FROM wc QUALIFY word_rank <= 5
