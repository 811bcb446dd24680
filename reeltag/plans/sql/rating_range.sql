-- Smallest and largest stored rating, rated and NULL row counts.
SELECT min(rating) AS min_rating, max(rating) AS max_rating,
       count(rating) AS n_rated, count(*) - count(rating) AS n_null
FROM ratings
