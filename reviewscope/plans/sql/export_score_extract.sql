-- The score extract read back.
SELECT nullif(regexp_replace(product_id, '[\t\r\n]', ' ', 'g'), '') AS product_id, nullif(regexp_replace(user_id, '[\t\r\n]', ' ', 'g'), '') AS user_id, score FROM reviews
