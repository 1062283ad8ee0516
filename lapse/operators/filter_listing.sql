-- Facet rows dropped in the 31 days up to the date of the latest sighting, available,
-- ranked above zero and under .com, .net or .org.
WITH r AS (SELECT DISTINCT * FROM listing_rows),
d AS (SELECT CAST(max(seen_at) AS DATE) AS as_of FROM r)
SELECT r.seq, r.crawl_id, r.name, r.available, r.page_rank, r.dropped_at, r.seen_at
FROM r, d
WHERE r.available AND r.page_rank > 0 AND NOT isnan(r.page_rank)
  AND (suffix(r.name, '.com') OR suffix(r.name, '.net') OR suffix(r.name, '.org'))
  AND CAST(r.dropped_at AS DATE) BETWEEN d.as_of - INTERVAL 30 DAY AND d.as_of
