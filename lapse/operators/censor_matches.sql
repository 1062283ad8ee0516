-- Rows whose stem holds cleaned words, with the words and those standing as tokens.
WITH w AS (SELECT DISTINCT lower(trim(word, ' ' || chr(9) || chr(13) || chr(10))) AS word FROM blocklist WHERE length(lower(trim(word, ' ' || chr(9) || chr(13) || chr(10)))) > 0),
t AS (SELECT id, name, CASE WHEN contains(lower(name), '.') THEN left(lower(name), length(lower(name)) - length(split_part(lower(name), '.', -1)) - 1) ELSE lower(name) END AS stem FROM domains WHERE name IS NOT NULL),
m AS (SELECT t.id, t.name, w.word,
             regexp_matches(t.stem, '(^|[-.])' || regexp_escape(w.word) || '($|[-.])', 's') AS tok
      FROM t JOIN w ON contains(t.stem, w.word))
SELECT id, name, list_sort(list(word)) AS words,
       list_sort(coalesce(list(word) FILTER (WHERE tok), [])) AS token_words
FROM m GROUP BY id, name
