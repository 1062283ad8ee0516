-- Failed checks per checker and error text.
SELECT checker, detail, count(*) AS failures, count(DISTINCT name) AS names,
       min(checked_at) AS first_at, max(checked_at) AS last_at
FROM (SELECT DISTINCT * FROM checks) WHERE available IS NULL GROUP BY checker, detail
