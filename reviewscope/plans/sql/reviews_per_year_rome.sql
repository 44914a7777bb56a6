-- Review rows per calendar year in Europe/Rome (NULL time gives the NULL year).
SELECT year(timezone('Europe/Rome', to_timestamp(time)))::INTEGER AS year, count(*) AS review_count FROM reviews GROUP BY 1
