-- Successful checks per name, changes of result between consecutive ones and the last change.
WITH s AS (
  SELECT name, checked_at, available,
         lag(available) OVER (PARTITION BY name ORDER BY checked_at, seq) AS prev
  FROM (SELECT DISTINCT * FROM checks) WHERE available IS NOT NULL
)
SELECT name, count(*) AS checks,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> available) AS flips,
       max(checked_at) FILTER (WHERE prev IS NOT NULL AND prev <> available) AS last_flip_at
FROM s GROUP BY name
