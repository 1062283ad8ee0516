-- Facet rows loaded as records (latest seq per name wins) over the snapshot.
WITH s AS (SELECT * FROM domains WHERE name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY name ORDER BY id DESC) = 1),
r AS (SELECT DISTINCT * FROM listing_rows WHERE name IS NOT NULL AND NOT contains(name, ' ')),
w AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq DESC) = 1),
rec AS (
  SELECT CAST(CAST('0x' || substr(md5(name), 1, 16) AS UBIGINT) AS DECIMAL(20,0)) AS id, name, available,
         CAST(NULL AS BOOLEAN) AS valid,
         CASE WHEN isnan(page_rank) THEN NULL
              ELSE CAST(CAST(page_rank AS VARCHAR) AS DECIMAL(18,3)) END AS page_rank,
         CAST(NULL AS BOOLEAN) AS censored
  FROM w
)
SELECT * FROM rec
UNION ALL
SELECT s.id, s.name, s.available, s.valid, s.page_rank, s.censored FROM s
WHERE s.name NOT IN (SELECT name FROM rec)
