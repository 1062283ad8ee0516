-- valid from each name's latest successful check, then names known to be taken removed.
WITH s AS (SELECT * FROM domains WHERE name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY name ORDER BY id DESC) = 1),
l AS (SELECT name, available FROM checks WHERE available IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY name ORDER BY checked_at DESC, seq DESC) = 1),
r AS (SELECT s.id, s.name, s.available,
             CASE WHEN l.name IS NOT NULL THEN l.available ELSE s.valid END AS valid,
             s.page_rank, s.censored
      FROM s LEFT JOIN l ON l.name = s.name)
SELECT * FROM r WHERE valid IS DISTINCT FROM false
