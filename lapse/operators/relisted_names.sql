-- Names reported as dropped on two or more distinct dates.
SELECT name, count(DISTINCT CAST(dropped_at AS DATE)) AS drops,
       min(CAST(dropped_at AS DATE)) AS first_drop, max(CAST(dropped_at AS DATE)) AS last_drop
FROM listing_rows WHERE name IS NOT NULL AND dropped_at IS NOT NULL
GROUP BY name HAVING count(DISTINCT CAST(dropped_at AS DATE)) >= 2
