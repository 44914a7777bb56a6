-- Yearly top products with their top words as one ranked list of (word, word_count).
WITH q AS (
WITH keyed AS (SELECT *, year(make_timestamp(time * 1000000)) AS year FROM reviews WHERE product_id IS NOT NULL AND time IS NOT NULL),
words AS (
  SELECT year, product_id, word FROM (
    SELECT year, product_id, unnest(regexp_split_to_array(text, '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+')) AS word FROM keyed) w
  WHERE length(word) >= 4),
counts AS (SELECT year, product_id, count(*) AS review_count FROM keyed GROUP BY year, product_id),
top AS (
  SELECT year, product_id, review_count,
         row_number() OVER (PARTITION BY year ORDER BY review_count DESC, product_id) AS product_rank
  FROM counts QUALIFY product_rank <= 10),
wc AS (
  SELECT w.year, w.product_id, w.word, count(*) AS word_count
  FROM words w JOIN top t ON t.year = w.year AND t.product_id = w.product_id
  GROUP BY w.year, w.product_id, w.word),
tw AS (
  SELECT *, row_number() OVER (PARTITION BY year, product_id ORDER BY word_count DESC, word) AS word_rank
  FROM wc QUALIFY word_rank <= 5)
SELECT t.year::INTEGER AS year, t.product_id, t.review_count, t.product_rank::INTEGER AS product_rank,
       tw.word, tw.word_count, tw.word_rank::INTEGER AS word_rank
FROM top t JOIN tw ON tw.year = t.year AND tw.product_id = t.product_id
)
SELECT year, product_id, review_count,
       list({'word': word, 'word_count': word_count} ORDER BY word_rank) AS words
FROM q GROUP BY year, product_id, review_count
