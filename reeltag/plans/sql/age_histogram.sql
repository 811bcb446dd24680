-- Equal-width density histogram with 20 bins, last bin closed, all bins present.
WITH v AS (SELECT CAST(age AS DOUBLE) AS x FROM viewers WHERE age IS NOT NULL),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
             count(*) AS cnt FROM v),
b AS (SELECT least(CAST(floor((x - lo) * 20 / (hi - lo)) AS INTEGER) + 1, 20) AS bin FROM v CROSS JOIN s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 20 + 1))
SELECT bins.bin, lo + (bins.bin - 1) * ((hi - lo) / 20) AS lo, lo + bins.bin * ((hi - lo) / 20) AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       coalesce(c.n, 0) / (cnt * ((hi - lo) / 20)) AS density
FROM bins CROSS JOIN s LEFT JOIN c ON bins.bin = c.bin
