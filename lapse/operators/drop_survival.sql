-- Product-limit estimate of how long dropped names stay free, per suffix.
WITH d AS (
  SELECT DISTINCT name, CAST(dropped_at AS DATE) AS dropped_on FROM listing_rows WHERE name IS NOT NULL AND dropped_at IS NOT NULL
), c AS (
  SELECT name, CAST(checked_at AS DATE) AS date, available FROM checks WHERE available IS NOT NULL
), o AS (
  SELECT c.name, d.dropped_on, c.date, c.available FROM c ASOF JOIN d ON c.name = d.name AND c.date >= d.dropped_on
), e AS (
  SELECT name, dropped_on, min(date) FILTER (WHERE NOT available) AS taken_on, max(date) AS last_on FROM o GROUP BY ALL
), l AS (
  SELECT CASE WHEN strpos(name, '.') > 0 THEN '.' || split_part(name, '.', -1) END AS suffix,
         coalesce(taken_on, last_on) - dropped_on AS day, taken_on IS NOT NULL AS taken FROM e
), r AS (
  SELECT a.suffix, a.day, count(*) AS at_risk, count(*) FILTER (WHERE b.day = a.day AND b.taken) AS taken
  FROM (SELECT DISTINCT suffix, day FROM l WHERE taken) a JOIN l b ON a.suffix IS NOT DISTINCT FROM b.suffix AND b.day >= a.day
  GROUP BY ALL
)
SELECT suffix, CAST(day AS INTEGER) AS day, at_risk, taken,
       product(1 - taken / at_risk) OVER (PARTITION BY suffix ORDER BY day) AS survival
FROM r
