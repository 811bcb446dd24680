-- Every log row with its first failing check; one of identical clean rows passes.
WITH c AS (
  SELECT r.*, CASE
      WHEN rating IS NULL THEN 'null_rating'
      WHEN rating NOT IN (1, 2, 3, 4, 5) THEN 'bad_rating'
      WHEN ts IS NULL THEN 'null_ts'
      WHEN user_id NOT IN (SELECT user_id FROM viewers WHERE user_id IS NOT NULL) THEN 'unknown_user'
      WHEN item_id NOT IN (SELECT item_id FROM movies WHERE item_id IS NOT NULL) THEN 'unknown_item'
    END AS base_reason,
    row_number() OVER (PARTITION BY user_id, item_id, rating, ts) AS copy_no
  FROM ratings r)
SELECT user_id, item_id, rating, ts,
       coalesce(base_reason, CASE WHEN copy_no > 1 THEN 'duplicate' END) IS NULL AS valid,
       coalesce(base_reason, CASE WHEN copy_no > 1 THEN 'duplicate' END) AS reason
FROM c
