-- Rows whose suffix is not exactly .com, .net or .org.
SELECT id, name, CASE WHEN strpos(name, '.') > 0 THEN '.' || split_part(name, '.', -1) END AS suffix
FROM domains
WHERE name IS NOT NULL
  AND coalesce(CASE WHEN strpos(name, '.') > 0 THEN '.' || split_part(name, '.', -1) END
               NOT IN ('.com', '.net', '.org'), true)
