-- The review table, unchanged.
SELECT * FROM reviews
