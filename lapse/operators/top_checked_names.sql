-- The 20 most checked names.
SELECT CAST(row_number() OVER (ORDER BY checks DESC, name) AS INTEGER) AS rank_no, name, checks
FROM (SELECT name, count(*) AS checks FROM (SELECT DISTINCT * FROM checks) GROUP BY name)
ORDER BY checks DESC, name LIMIT 20
