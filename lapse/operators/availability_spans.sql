-- Maximal runs of consecutive successful checks with one result, per name.
WITH s AS (
  SELECT name, checked_at, seq, available,
         lag(available) OVER (PARTITION BY name ORDER BY checked_at, seq) AS prev
  FROM (SELECT DISTINCT * FROM checks) WHERE available IS NOT NULL
), n AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev <> available THEN 1 ELSE 0 END)
            OVER (PARTITION BY name ORDER BY checked_at, seq ROWS UNBOUNDED PRECEDING) AS span_no
  FROM s
)
SELECT name, CAST(span_no AS INTEGER) AS span_no, any_value(available) AS available,
       min(checked_at) AS first_at, max(checked_at) AS last_at, count(*) AS checks
FROM n GROUP BY name, span_no
