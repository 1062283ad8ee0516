-- Disagreement between checkers' latest successful verdicts per name and clock hour.
WITH v AS (
  SELECT name, date_trunc('hour', checked_at) AS hour, checker,
         arg_max(available, (checked_at, seq)) AS v
  FROM (SELECT DISTINCT * FROM checks) WHERE available IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT a.checker AS checker_a, b.checker AS checker_b, count(*) AS pairs,
       count(*) FILTER (WHERE a.v <> b.v) AS disagreements,
       count(*) FILTER (WHERE a.v <> b.v) / count(*) AS disagreement_rate
FROM v a JOIN v b ON a.name = b.name AND a.hour = b.hour AND a.checker < b.checker
GROUP BY 1, 2
