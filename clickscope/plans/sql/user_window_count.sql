-- Clicks per user per 10 s window, disorder bound d = 1 s, late clicks dropped.
WITH clicks AS (
    SELECT DISTINCT seq, "user", ts_ms FROM click_events
), marked AS (
    SELECT "user",
           ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS watermark_ms
    FROM clicks
)
SELECT "user", window_start_ms, window_start_ms + 10000 AS window_end_ms, count(*) AS clicks
FROM marked
WHERE watermark_ms IS NULL OR watermark_ms < window_start_ms + 10000
GROUP BY "user", window_start_ms
