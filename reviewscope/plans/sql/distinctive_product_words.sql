-- Each product's 5 words with the highest count times ln(products / products using the word).
WITH words AS (
  SELECT product_id, unnest(regexp_split_to_array(text, '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+')) AS word
  FROM reviews WHERE product_id IS NOT NULL AND text IS NOT NULL),
c AS (SELECT product_id, word, count(*) AS word_count FROM words WHERE length(word) >= 4 GROUP BY ALL),
u AS (SELECT word, count(*) AS product_count FROM c GROUP BY word),
w AS (
  SELECT product_id, word, word_count, product_count,
         word_count * ln((SELECT count(DISTINCT product_id) FROM c) / product_count) AS weight
  FROM c JOIN u USING (word))
SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY round(weight, 6) DESC, word) AS word_rank FROM w QUALIFY word_rank <= 5
