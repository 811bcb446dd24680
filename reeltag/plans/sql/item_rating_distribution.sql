-- How many users currently rate each item 1, 2, 3, 4 and 5.
WITH cur AS (SELECT item_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts IS NOT NULL DESC, ts DESC, rating DESC) AS rn
  FROM ratings WHERE rating BETWEEN 1 AND 5) WHERE rn = 1 AND rating = floor(rating))
SELECT item_id, count(*) FILTER (rating = 1) AS n_1, count(*) FILTER (rating = 2) AS n_2, count(*) FILTER (rating = 3) AS n_3,
       count(*) FILTER (rating = 4) AS n_4, count(*) FILTER (rating = 5) AS n_5, count(*) AS n
FROM cur GROUP BY item_id
