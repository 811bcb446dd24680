-- Distinct terms of cleaned titles, indexed in code-point order, with movie counts.
WITH t AS (SELECT item_id, unnest(list_distinct(string_split(CASE WHEN regexp_matches(title, '\([\pL\pN_]+\)') THEN regexp_replace(regexp_extract(title, '^(.*?)\([\pL\pN_]+\)', 1, 's'), '^\s+|\s+$', '', 'g') ELSE title END, ' '))) AS term FROM movies),
c AS (SELECT term, count(*) AS n_movies FROM t GROUP BY term)
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, n_movies FROM c
