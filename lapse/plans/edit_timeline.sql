-- Every edit per name with the period its values held.
SELECT name,
       CAST(row_number() OVER (PARTITION BY name ORDER BY edited_at, edit_seq) AS INTEGER) AS version,
       edit_seq, valid, page_rank, edited_at AS valid_from,
       lead(edited_at) OVER (PARTITION BY name ORDER BY edited_at, edit_seq) AS valid_to
FROM (SELECT DISTINCT * FROM edits) WHERE name IS NOT NULL
