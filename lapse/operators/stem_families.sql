-- Stems held by two or more distinct names, with their suffixes.
WITH n AS (SELECT DISTINCT name FROM domains WHERE contains(name, '.')),
s AS (SELECT name, left(name, length(name) - length(split_part(name, '.', -1)) - 1) AS stem,
             '.' || split_part(name, '.', -1) AS suffix FROM n)
SELECT stem, count(*) AS names, list_sort(list(DISTINCT suffix)) AS suffixes
FROM s GROUP BY stem HAVING count(*) >= 2
