-- Each UTC year and product's vocabulary with counts, as two aligned space-separated lists.
WITH keyed AS (SELECT *, year(make_timestamp(time * 1000000)) AS year FROM reviews WHERE product_id IS NOT NULL AND time IS NOT NULL),
words AS (SELECT year, product_id, unnest(regexp_split_to_array(text, '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+')) AS word FROM keyed),
wc AS (SELECT year, product_id, word, count(*) AS word_count FROM words WHERE length(word) >= 4
       GROUP BY year, product_id, word),
prof AS (SELECT year, product_id,
                array_to_string(list(word ORDER BY word), ' ') AS words,
                array_to_string(list(word_count::VARCHAR ORDER BY word), ' ') AS counts
         FROM wc GROUP BY year, product_id),
rc AS (SELECT year, product_id, count(*) AS review_count FROM keyed GROUP BY year, product_id)
SELECT p.year::INTEGER AS year, p.product_id, rc.review_count, p.words, p.counts
FROM prof p JOIN rc ON rc.year = p.year AND rc.product_id = p.product_id
