-- Distinct dropped names per day and over the trailing 31 days.
WITH nd AS (SELECT DISTINCT name, CAST(dropped_at AS DATE) AS d FROM listing_rows
            WHERE name IS NOT NULL AND dropped_at IS NOT NULL),
days AS (SELECT DISTINCT d AS day FROM nd)
SELECT day,
       (SELECT count(*) FROM nd WHERE nd.d = days.day) AS names,
       (SELECT count(DISTINCT name) FROM nd WHERE nd.d BETWEEN days.day - INTERVAL 30 DAY AND days.day) AS names_31d
FROM days
