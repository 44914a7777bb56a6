-- Each UTC year's 10 users with most reviews and the share of those with a helpful vote.
WITH c AS (
  SELECT year(make_timestamp(time * 1000000))::INTEGER AS year, user_id, count(*) AS review_count,
         sum(CASE WHEN helpful_num >= 1 THEN 1 ELSE 0 END) AS helpful
  FROM reviews WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL)
SELECT year, user_id, review_count, row_number() OVER (PARTITION BY year ORDER BY review_count DESC, user_id) AS user_rank,
       helpful / review_count AS helpful_share
FROM c QUALIFY user_rank <= 10
