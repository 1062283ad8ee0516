-- Rows per unit-wide rank bucket.
SELECT CAST(floor(page_rank) AS INTEGER) AS bucket, count(*) AS rows,
       count(*) FILTER (WHERE available) AS available_rows
FROM domains GROUP BY 1
