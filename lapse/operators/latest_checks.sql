-- Each checked name's last successful check, with counts of all and failed checks.
WITH c AS (SELECT DISTINCT * FROM checks),
ok AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY checked_at DESC, seq DESC) AS r
  FROM c WHERE available IS NOT NULL
)
SELECT ok.name, ok.seq, ok.available, ok.checked_at, ok.checker,
       n.checks, n.failed
FROM ok JOIN (SELECT name, count(*) AS checks, count(*) FILTER (WHERE available IS NULL) AS failed
              FROM c GROUP BY name) n ON n.name = ok.name
WHERE ok.r = 1
