-- User 1's current ratings of known movies, highest first.
WITH cur AS (SELECT user_id, item_id, rating, ts, n_events FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts IS NOT NULL DESC, ts DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, item_id) AS n_events
  FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5) WHERE rn = 1)
SELECT c.user_id, c.item_id, m.title, c.rating,
       CAST(row_number() OVER (ORDER BY c.rating DESC, c.item_id) AS INTEGER) AS rank
FROM cur c JOIN movies m ON c.item_id = m.item_id WHERE c.user_id = 1
