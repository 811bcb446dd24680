-- Index 0..k-1 of each distinct non-NULL occupation in code-point order.
SELECT occupation, CAST(row_number() OVER (ORDER BY occupation) - 1 AS INTEGER) AS occ_index
FROM (SELECT DISTINCT occupation FROM viewers WHERE occupation IS NOT NULL)
