-- Truncated mean event time per user per 1 s window, d = 0, late clicks dropped.
WITH clicks AS (
    SELECT DISTINCT seq, "user", ts_ms FROM click_events
), marked AS (
    SELECT "user", ts_ms,
           ts_ms - (((ts_ms % 1000) + 1000) % 1000) AS window_start_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms
    FROM clicks
)
SELECT "user", window_start_ms, window_start_ms + 1000 AS window_end_ms,
       CAST(trunc(sum(CAST(ts_ms AS HUGEINT)) / count(*)) AS BIGINT) AS avg_ts_ms,
       count(*) AS clicks
FROM marked
WHERE watermark_ms IS NULL OR watermark_ms < window_start_ms + 1000
GROUP BY "user", window_start_ms
