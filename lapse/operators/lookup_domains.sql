-- Snapshot rows whose name equals an edited name.
SELECT * FROM domains WHERE name IN (SELECT name FROM edits WHERE name IS NOT NULL)
