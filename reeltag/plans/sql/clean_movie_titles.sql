-- Titles cut before the first parenthesised single word and trimmed.
SELECT item_id, title, CASE WHEN regexp_matches(title, '\([\pL\pN_]+\)') THEN regexp_replace(regexp_extract(title, '^(.*?)\([\pL\pN_]+\)', 1, 's'), '^\s+|\s+$', '', 'g') ELSE title END AS clean_title FROM movies
