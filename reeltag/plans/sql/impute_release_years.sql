-- Unreadable years flagged and filled with the exact median year, truncated.
WITH y AS (SELECT item_id, CASE WHEN length(release_date) >= 4 THEN TRY_CAST(right(release_date, 4) AS INTEGER) END AS year FROM movies)
SELECT item_id, year, year IS NULL AS year_missing,
       coalesce(year, CAST(trunc((SELECT median(year) FROM y)) AS INTEGER)) AS year_filled
FROM y
