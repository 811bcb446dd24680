-- Binary title vectors over the title vocabulary.
WITH t AS (SELECT item_id, unnest(list_distinct(string_split(CASE WHEN regexp_matches(title, '\([\pL\pN_]+\)') THEN regexp_replace(regexp_extract(title, '^(.*?)\([\pL\pN_]+\)', 1, 's'), '^\s+|\s+$', '', 'g') ELSE title END, ' '))) AS term FROM movies),
v AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index FROM (SELECT DISTINCT term FROM t)),
h AS (SELECT t.item_id, list_sort(list(v.term_index)) AS indices FROM t JOIN v USING (term) GROUP BY t.item_id)
SELECT m.item_id, CAST((SELECT count(*) FROM v) AS INTEGER) AS size,
       coalesce(h.indices, CAST([] AS INTEGER[])) AS indices,
       coalesce(list_transform(h.indices, lambda x: 1.0::DOUBLE), CAST([] AS DOUBLE[])) AS "values"
FROM movies m LEFT JOIN h USING (item_id)
