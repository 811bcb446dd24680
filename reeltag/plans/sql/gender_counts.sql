-- Rows per stored gender value, NULL included.
SELECT gender, count(*) AS n FROM viewers GROUP BY gender
