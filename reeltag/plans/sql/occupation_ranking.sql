-- Occupations by row count, most common first, ties by code point.
SELECT occupation, n, CAST(row_number() OVER (ORDER BY n DESC, occupation) AS INTEGER) AS rank
FROM (SELECT occupation, count(*) AS n FROM viewers WHERE occupation IS NOT NULL GROUP BY occupation)
