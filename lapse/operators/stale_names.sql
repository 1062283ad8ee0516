-- Snapshot rows without a successful check in the 7 days up to 2026-07-01.
WITH last AS (
  SELECT name, max(checked_at) AS last_checked_at FROM checks
  WHERE available IS NOT NULL AND checked_at <= TIMESTAMP '2026-07-01 00:00:00'
  GROUP BY name
)
SELECT d.id, d.name, l.last_checked_at
FROM domains d LEFT JOIN last l ON l.name = d.name
WHERE d.name IS NOT NULL
  AND (l.last_checked_at IS NULL OR l.last_checked_at < TIMESTAMP '2026-06-24 00:00:00')
