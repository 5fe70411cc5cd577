-- Each click's lateness class for its 10 s window, d = 2 s, L = 10 min.
WITH clicks AS (SELECT DISTINCT seq, ts_ms FROM click_events),
marked AS (
    SELECT seq, ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS window_end_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS watermark_ms
    FROM clicks
)
SELECT seq, window_end_ms, watermark_ms,
       CASE WHEN watermark_ms IS NULL OR watermark_ms < window_end_ms THEN 'on_time'
            WHEN watermark_ms < window_end_ms + 600000 THEN 'late' ELSE 'too_late' END AS kind
FROM marked
