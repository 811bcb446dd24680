-- Movies per age in years at 1998, from the last four characters of the release date.
SELECT CAST(1998 - year AS INTEGER) AS age, count(*) AS n
FROM (SELECT CASE WHEN length(release_date) >= 4 THEN TRY_CAST(right(release_date, 4) AS INTEGER) END AS year FROM movies) WHERE year IS NOT NULL GROUP BY 1
