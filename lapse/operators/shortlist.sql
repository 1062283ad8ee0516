-- Names of rows with valid, a positive rank, not censored and a .com, .net or .org suffix.
SELECT DISTINCT name FROM domains
WHERE name IS NOT NULL AND valid AND page_rank > 0 AND censored = false
  AND (suffix(name, '.com') OR suffix(name, '.net') OR suffix(name, '.org'))
