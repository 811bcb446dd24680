-- Users and interpolated age quartiles per stored occupation, with one age per user and occupation.
SELECT o.occupation, o.n_users, a.q1, a.median, a.q3
FROM (SELECT occupation, count(DISTINCT user_id) AS n_users FROM viewers GROUP BY occupation) o
LEFT JOIN (SELECT occupation, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3
           FROM (SELECT DISTINCT occupation, user_id, CAST(age AS DOUBLE) AS age FROM viewers WHERE age IS NOT NULL)
           GROUP BY occupation) a ON o.occupation IS NOT DISTINCT FROM a.occupation
