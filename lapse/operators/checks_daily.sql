-- Check volume, failures, results and distinct names per day and checker.
SELECT CAST(checked_at AS DATE) AS day, checker, count(*) AS checks,
       count(*) FILTER (WHERE available IS NULL) AS failed,
       count(*) FILTER (WHERE available) AS available_true,
       count(*) FILTER (WHERE NOT available) AS available_false,
       count(DISTINCT name) AS names
FROM (SELECT DISTINCT * FROM checks) GROUP BY 1, 2
