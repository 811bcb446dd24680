-- Rows and exact distinct users, genders and occupations.
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT gender) AS n_genders, count(DISTINCT occupation) AS n_occupations
FROM viewers
