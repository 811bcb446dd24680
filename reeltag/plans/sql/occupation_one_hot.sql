-- One-hot occupation vector per user row; NULL occupation gives empty arrays.
WITH idx AS (
  SELECT occupation, CAST(row_number() OVER (ORDER BY occupation) - 1 AS INTEGER) AS occ_index
  FROM (SELECT DISTINCT occupation FROM viewers WHERE occupation IS NOT NULL)
), k AS (SELECT CAST(count(*) AS INTEGER) AS k FROM idx)
SELECT v.user_id, v.occupation, k.k AS size,
       CASE WHEN i.occ_index IS NULL THEN CAST([] AS INTEGER[]) ELSE [i.occ_index] END AS indices,
       CASE WHEN i.occ_index IS NULL THEN CAST([] AS DOUBLE[]) ELSE [1.0::DOUBLE] END AS "values"
FROM viewers v LEFT JOIN idx i ON v.occupation = i.occupation CROSS JOIN k
