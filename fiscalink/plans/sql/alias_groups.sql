-- Corrected names with more than one correction row, their sorted distinct counties and
-- whether those disagree.
SELECT name, count(*) AS n_rows,
       list_sort(list_distinct(list(county))) AS counties,
       len(list_distinct(list(county))) > 1 AS conflict
FROM name_aliases
GROUP BY name
HAVING count(*) > 1
