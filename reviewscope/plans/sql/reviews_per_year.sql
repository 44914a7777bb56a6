-- Review rows per UTC calendar year (NULL time gives the NULL year).
SELECT year(make_timestamp(time * 1000000))::INTEGER AS year, count(*) AS review_count FROM reviews GROUP BY 1
