-- The prod shape of the snapshot.
SELECT CAST(id AS VARCHAR) AS id, name, valid, page_rank FROM domains WHERE name IS NOT NULL
