-- Each product's 5 reviews with the highest lower Wilson bound of their helpful votes.
WITH r AS (
  SELECT DISTINCT id, product_id, score, summary, text, helpful_den::DOUBLE AS n, helpful_num / helpful_den AS p
  FROM reviews WHERE product_id IS NOT NULL AND helpful_num >= 1 AND helpful_num <= helpful_den),
h AS (
  SELECT *, (p + 1.96 * 1.96 / (2 * n) - 1.96 * sqrt(p * (1 - p) / n + 1.96 * 1.96 / (4 * n * n))) / (1 + 1.96 * 1.96 / n) AS helpfulness FROM r)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY round(helpfulness, 12) DESC, id) AS review_rank,
       id, helpfulness, score, summary, text
FROM h QUALIFY review_rank <= 5
