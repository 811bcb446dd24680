-- Rows per part of the day of the UTC rating hour; all five parts present.
WITH h AS (SELECT ((ts % 86400 + 86400) % 86400) // 3600 AS hour FROM ratings WHERE ts IS NOT NULL),
p AS (SELECT CASE WHEN hour BETWEEN 7 AND 11 THEN 'morning' WHEN hour BETWEEN 12 AND 13 THEN 'lunch'
                  WHEN hour BETWEEN 14 AND 17 THEN 'afternoon' WHEN hour BETWEEN 18 AND 22 THEN 'evening'
                  ELSE 'night' END AS period FROM h),
c AS (SELECT period, count(*) AS n FROM p GROUP BY period)
SELECT t.period, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (VALUES ('morning'), ('lunch'), ('afternoon'), ('evening'), ('night')) t(period)
LEFT JOIN c ON t.period = c.period
