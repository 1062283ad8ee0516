-- The 100 shortlisted names with the highest rank.
WITH s AS (SELECT * FROM domains WHERE name IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY name ORDER BY id DESC) = 1),
q AS (SELECT name, page_rank FROM s
      WHERE valid AND page_rank > 0 AND censored = false
        AND (suffix(name, '.com') OR suffix(name, '.net') OR suffix(name, '.org')))
SELECT CAST(row_number() OVER (ORDER BY page_rank DESC, name) AS INTEGER) AS rank_no, name, page_rank
FROM q ORDER BY page_rank DESC, name LIMIT 100
