-- Exact distinct users per 10 s window, d = 2 s, late clicks dropped; null is one user value.
WITH clicks AS (
    SELECT DISTINCT seq, "user", ts_ms FROM click_events
), marked AS (
    SELECT "user",
           ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS watermark_ms
    FROM clicks
), kept AS (
    SELECT DISTINCT window_start_ms, "user" FROM marked
    WHERE watermark_ms IS NULL OR watermark_ms < window_start_ms + 10000
)
SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms, count(*) AS uv
FROM kept GROUP BY window_start_ms
