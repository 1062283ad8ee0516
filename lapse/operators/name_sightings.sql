-- Per name: sightings, crawls, first and last seen, latest rank, ever unavailable.
WITH r AS (SELECT DISTINCT * FROM listing_rows WHERE name IS NOT NULL)
SELECT name, count(*) AS sightings, count(DISTINCT crawl_id) AS crawls,
       min(seen_at) AS first_seen, max(seen_at) AS last_seen,
       (list(page_rank ORDER BY seq DESC))[1] AS last_rank,
       coalesce(bool_or(NOT available), false) AS ever_unavailable
FROM r GROUP BY name
