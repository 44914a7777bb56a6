-- Each review's helpfulness ratio, 0 without votes.
SELECT id, user_id,
       CASE WHEN helpful_den IS NULL OR helpful_den = 0 THEN 0.0 ELSE helpful_num::DOUBLE / helpful_den END AS utility
FROM reviews
