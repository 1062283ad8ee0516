-- censored set to whether a cleaned blocklist word occurs in the lower-cased stem.
WITH s AS (SELECT * FROM domains WHERE name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY name ORDER BY id DESC) = 1),
w AS (SELECT DISTINCT lower(trim(word, ' ' || chr(9) || chr(13) || chr(10))) AS word FROM blocklist WHERE length(lower(trim(word, ' ' || chr(9) || chr(13) || chr(10)))) > 0),
t AS (SELECT *, CASE WHEN contains(lower(name), '.') THEN left(lower(name), length(lower(name)) - length(split_part(lower(name), '.', -1)) - 1) ELSE lower(name) END AS stem FROM s)
SELECT id, name, available, valid, page_rank,
       EXISTS (SELECT 1 FROM w WHERE contains(t.stem, w.word)) AS censored
FROM t
