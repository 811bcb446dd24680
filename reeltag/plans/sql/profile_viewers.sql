-- Users per occupation (NULL its own group) with the row and occupation totals.
SELECT occupation, count(*) AS n_users,
       (SELECT count(*) FROM viewers) AS total_rows,
       (SELECT count(DISTINCT occupation) FROM viewers) AS n_occupations
FROM viewers GROUP BY occupation
