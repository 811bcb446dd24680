-- Current ratings per user and genre position, with the user's mean over all current ratings.
WITH cur AS (SELECT user_id, item_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts IS NOT NULL DESC, ts DESC, rating DESC) AS rn
  FROM ratings WHERE rating BETWEEN 1 AND 5) WHERE rn = 1),
g AS (SELECT item_id, unnest(genre_flags) AS flag, generate_subscripts(genre_flags, 1) - 1 AS genre FROM movies)
SELECT c.user_id, CAST(g.genre AS INTEGER) AS genre, count(*) AS n_ratings, avg(c.rating) AS mean_rating, any_value(u.user_mean) AS user_mean
FROM cur c JOIN g ON c.item_id = g.item_id AND g.flag = 1
JOIN (SELECT user_id, avg(rating) AS user_mean FROM cur GROUP BY user_id) u ON u.user_id = c.user_id
GROUP BY c.user_id, g.genre
