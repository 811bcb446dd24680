-- Readable and unreadable years, mean and exact median year.
SELECT count(year) AS n_valid, count(*) - count(year) AS n_missing,
       avg(year) AS mean_year, CAST(median(year) AS DOUBLE) AS median_year
FROM (SELECT CASE WHEN length(release_date) >= 4 THEN TRY_CAST(right(release_date, 4) AS INTEGER) END AS year FROM movies)
