-- Movies per age band [0,5), [5,10), [10,20), [20,40), [40,80].
WITH a AS (SELECT 1998 - year AS age FROM (SELECT CASE WHEN length(release_date) >= 4 THEN TRY_CAST(right(release_date, 4) AS INTEGER) END AS year FROM movies) WHERE year IS NOT NULL),
bands AS (SELECT * FROM (VALUES (1, 0, 5), (2, 5, 10), (3, 10, 20), (4, 20, 40), (5, 40, 80)) t(band, lo, hi))
SELECT CAST(band AS INTEGER) AS band, CAST(lo AS INTEGER) AS lo, CAST(hi AS INTEGER) AS hi,
       CAST((SELECT count(*) FROM a WHERE a.age >= bands.lo AND (a.age < bands.hi OR (bands.band = 5 AND a.age = 80))) AS BIGINT) AS n
FROM bands
