-- Per cleaned word, the rows it flags as a substring and as a whole token.
WITH w AS (SELECT DISTINCT lower(trim(word, ' ' || chr(9) || chr(13) || chr(10))) AS word FROM blocklist WHERE length(lower(trim(word, ' ' || chr(9) || chr(13) || chr(10)))) > 0),
t AS (SELECT name, CASE WHEN contains(lower(name), '.') THEN left(lower(name), length(lower(name)) - length(split_part(lower(name), '.', -1)) - 1) ELSE lower(name) END AS stem FROM domains WHERE name IS NOT NULL)
SELECT w.word, CAST(length(w.word) AS INTEGER) AS length,
       count(t.name) AS substring_names,
       count(t.name) FILTER (WHERE regexp_matches(t.stem, '(^|[-.])' || regexp_escape(w.word) || '($|[-.])', 's')) AS token_names
FROM w LEFT JOIN t ON contains(t.stem, w.word)
GROUP BY w.word
