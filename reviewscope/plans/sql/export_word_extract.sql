-- The word extract read back: UTC year, product, text with line breaks and tabs as spaces.
SELECT year(make_timestamp(time * 1000000))::INTEGER AS year, nullif(regexp_replace(product_id, '[\t\r\n]', ' ', 'g'), '') AS product_id, nullif(regexp_replace(text, '[\t\r\n]', ' ', 'g'), '') AS text
FROM reviews
