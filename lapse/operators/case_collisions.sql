-- Lower-cased forms held by two or more distinct names.
SELECT lower(name) AS folded, count(*) AS variants, list_sort(list(name)) AS names
FROM (SELECT DISTINCT name FROM domains WHERE name IS NOT NULL)
GROUP BY 1 HAVING count(*) >= 2
