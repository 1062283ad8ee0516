-- The shortlist with its three suffix tests joined by AND: never a row.
SELECT name FROM domains
WHERE valid AND page_rank > 0 AND censored = false
  AND suffix(name, '.com') AND suffix(name, '.net') AND suffix(name, '.org')
