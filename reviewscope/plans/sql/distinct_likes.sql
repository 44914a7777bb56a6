-- One (user, product) edge per like.
SELECT DISTINCT user_id, product_id FROM reviews
WHERE score >= 4 AND user_id IS NOT NULL AND product_id IS NOT NULL
