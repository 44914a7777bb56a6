-- The helpfulness extract read back.
SELECT nullif(regexp_replace(user_id, '[\t\r\n]', ' ', 'g'), '') AS user_id, helpful_num, helpful_den FROM reviews
