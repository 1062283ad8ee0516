-- Unbroken periods of each name on the shortlist, from the state before any change through all edits and checks.
WITH d AS (
  SELECT name, valid, page_rank FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY id DESC) AS k FROM domains WHERE name IS NOT NULL
  ) WHERE k = 1 AND censored = false AND (suffix(name, '.com') OR suffix(name, '.net') OR suffix(name, '.org'))
), c AS (
  SELECT name, NULL AS moment, 0 AS kind, 0 AS seq, valid, page_rank, true AS ranks FROM d
  UNION ALL
  SELECT name, edited_at, 1, edit_seq, valid, page_rank, true FROM (SELECT DISTINCT * FROM edits) WHERE name IN (SELECT name FROM d)
  UNION ALL
  SELECT name, checked_at, 2, seq, available, NULL, false FROM (SELECT DISTINCT * FROM checks)
  WHERE available IS NOT NULL AND name IN (SELECT name FROM d)
), r AS (  -- the rank that holds is the one of the latest edit
  SELECT *, sum(CASE WHEN ranks THEN 1 ELSE 0 END) OVER (PARTITION BY name ORDER BY moment NULLS FIRST, kind, seq) AS edit_no FROM c
), s AS (
  SELECT name, moment, kind, seq, coalesce(valid AND max(page_rank) OVER (PARTITION BY name, edit_no) > 0, false) AS listed FROM r
), t AS (  -- only the last state of a moment counts
  SELECT name, moment, listed FROM (SELECT *, row_number() OVER (PARTITION BY name, moment ORDER BY kind DESC, seq DESC) AS k FROM s) WHERE k = 1
), u AS (
  SELECT *, lag(listed, 1, false) OVER (PARTITION BY name ORDER BY moment NULLS FIRST) AS before FROM t
), v AS (
  SELECT name, moment, listed, lead(moment) OVER (PARTITION BY name ORDER BY moment NULLS FIRST) AS next_at FROM u WHERE listed <> before
)
SELECT name, CAST(row_number() OVER (PARTITION BY name ORDER BY moment NULLS FIRST) AS INTEGER) AS period_no, moment AS from_at, next_at AS to_at
FROM v WHERE listed
