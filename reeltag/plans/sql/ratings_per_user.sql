-- Log rows per user.
SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id
