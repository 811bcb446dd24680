-- Top 10 known movies by mean current rating among those with at least 20 ratings.
WITH cur AS (SELECT user_id, item_id, rating, ts, n_events FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts IS NOT NULL DESC, ts DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, item_id) AS n_events
  FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5) WHERE rn = 1),
s AS (SELECT c.item_id, count(*) AS n, avg(c.rating) AS mean_rating, any_value(m.title) AS title
      FROM cur c JOIN movies m ON c.item_id = m.item_id GROUP BY c.item_id HAVING count(*) >= 20)
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, n DESC, item_id) AS INTEGER) AS rank,
       item_id, CASE WHEN regexp_matches(title, '\([\pL\pN_]+\)') THEN regexp_replace(regexp_extract(title, '^(.*?)\([\pL\pN_]+\)', 1, 's'), '^\s+|\s+$', '', 'g') ELSE title END AS clean_title, n, mean_rating
FROM s ORDER BY rank LIMIT 10
