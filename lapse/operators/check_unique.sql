-- Key violations: repeated names, repeated ids and rows without a name.
SELECT 'name' AS kind, name AS value, count(*) AS rows FROM domains WHERE name IS NOT NULL
GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'id', CAST(id AS VARCHAR), count(*) FROM domains WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'name_null', NULL, count(*) FROM domains WHERE name IS NULL HAVING count(*) > 0
