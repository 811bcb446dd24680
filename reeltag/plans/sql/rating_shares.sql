-- Rows per stored rating value and its share of rated rows.
SELECT rating, count(*) AS n, count(*) / (SELECT count(rating) FROM ratings) AS share
FROM ratings WHERE rating IS NOT NULL GROUP BY rating
