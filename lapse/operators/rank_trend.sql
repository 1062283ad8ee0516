-- Per name: crawls ranking it, first and last rank in crawl order, change and falls.
WITH r AS (SELECT DISTINCT * FROM listing_rows
           WHERE name IS NOT NULL AND page_rank IS NOT NULL AND NOT isnan(page_rank)),
o AS (SELECT crawl_id, min(seen_at) AS crawl_start FROM listing_rows GROUP BY crawl_id),
pc AS (SELECT name, crawl_id, arg_max(page_rank, seq) AS rank FROM r GROUP BY name, crawl_id),
s AS (SELECT pc.name, pc.rank, o.crawl_start, pc.crawl_id,
             lag(pc.rank) OVER (PARTITION BY pc.name ORDER BY o.crawl_start, pc.crawl_id) AS prev
      FROM pc JOIN o USING (crawl_id))
SELECT name, count(*) AS crawls,
       arg_min(rank, (crawl_start, crawl_id)) AS first_rank,
       arg_max(rank, (crawl_start, crawl_id)) AS last_rank,
       arg_max(rank, (crawl_start, crawl_id)) - arg_min(rank, (crawl_start, crawl_id)) AS rank_change,
       sum(CASE WHEN prev IS NOT NULL AND rank < prev THEN 1 ELSE 0 END) AS decreases
FROM s GROUP BY name
