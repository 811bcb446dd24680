-- Users, current ratings and mean rating per occupation of the rating users.
WITH cur AS (SELECT user_id, item_id, rating, ts, n_events FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts IS NOT NULL DESC, ts DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, item_id) AS n_events
  FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5) WHERE rn = 1),
occ AS (SELECT DISTINCT user_id, occupation FROM viewers)
SELECT o.occupation, count(DISTINCT c.user_id) AS n_users, count(*) AS n_ratings, avg(c.rating) AS mean_rating
FROM cur c JOIN occ o ON c.user_id = o.user_id GROUP BY o.occupation
