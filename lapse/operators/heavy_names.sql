-- Names holding at least 1% of all checks, with their exact check counts.
WITH n AS (SELECT name, count(*) AS c FROM (SELECT DISTINCT * FROM checks) GROUP BY name)
SELECT name, CAST(c AS DOUBLE) AS approx_checks FROM n
WHERE c >= 0.01 * (SELECT sum(c) FROM n)
