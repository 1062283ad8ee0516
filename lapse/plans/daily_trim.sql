-- Snapshot rows not known to be taken.
WITH s AS (SELECT * FROM domains WHERE name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY name ORDER BY id DESC) = 1)
SELECT * FROM s WHERE valid IS DISTINCT FROM false
