-- Checks timed before the latest check with a lower seq.
WITH c AS (SELECT DISTINCT seq, name, checked_at FROM checks),
w AS (SELECT *, max(checked_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM c)
SELECT seq, name, checked_at, epoch_us(wm) - epoch_us(checked_at) AS lag_us
FROM w WHERE checked_at < wm
