-- The latest edit per name overwrites valid and page_rank of existing rows.
WITH s AS (SELECT * FROM domains WHERE name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY name ORDER BY id DESC) = 1),
e AS (SELECT * FROM (SELECT DISTINCT * FROM edits)
      QUALIFY row_number() OVER (PARTITION BY name ORDER BY edit_seq DESC) = 1)
SELECT s.id, s.name, s.available,
       CASE WHEN e.name IS NOT NULL THEN e.valid ELSE s.valid END AS valid,
       CASE WHEN e.name IS NOT NULL THEN e.page_rank ELSE s.page_rank END AS page_rank,
       s.censored
FROM s LEFT JOIN e ON e.name = s.name
