-- Reviews scored 4 or more, all columns.
SELECT * FROM reviews WHERE score >= 4
