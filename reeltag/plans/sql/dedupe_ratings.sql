-- One current valid rating per pair: latest ts (NULL oldest), then highest rating.
SELECT user_id, item_id, rating, ts, n_events FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts IS NOT NULL DESC, ts DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, item_id) AS n_events
  FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5) WHERE rn = 1
