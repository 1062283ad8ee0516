-- Rows, checks, screening and mean rank per exact suffix.
SELECT CASE WHEN strpos(name, '.') > 0 THEN '.' || split_part(name, '.', -1) END AS suffix,
       count(*) AS rows,
       count(*) FILTER (WHERE valid) AS valid_true,
       count(*) FILTER (WHERE valid IS NULL) AS valid_null,
       count(*) FILTER (WHERE censored) AS censored_true,
       count(*) FILTER (WHERE censored IS NULL) AS censored_null,
       count(*) FILTER (WHERE page_rank > 0) AS ranked,
       avg(CAST(page_rank AS DOUBLE)) AS mean_rank
FROM domains WHERE name IS NOT NULL GROUP BY 1
