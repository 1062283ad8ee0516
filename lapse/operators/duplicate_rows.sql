-- Sequence values held by two or more rows, per table, and whether the copies agree.
SELECT 'listing_rows' AS table_name, seq, count(*) AS copies,
       count(DISTINCT (seq, crawl_id, name, available, page_rank, dropped_at, seen_at)) = 1 AS identical
FROM listing_rows GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'checks', seq, count(*), count(DISTINCT (seq, name, available, checked_at, checker, detail)) = 1
FROM checks GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'edits', edit_seq, count(*), count(DISTINCT (edit_seq, name, valid, page_rank, edited_at)) = 1
FROM edits GROUP BY edit_seq HAVING count(*) > 1
