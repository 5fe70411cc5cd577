-- Page views per URL per 10 s window; a click is dropped once the greatest event time of
-- earlier arrivals has reached its window's end (bound d = 0).
WITH clicks AS (
    SELECT DISTINCT seq, url, ts_ms FROM click_events
), marked AS (
    SELECT url,
           ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress_ms
    FROM clicks
)
SELECT url, window_start_ms, window_start_ms + 10000 AS window_end_ms, count(*) AS view_count
FROM marked
WHERE progress_ms IS NULL OR progress_ms < window_start_ms + 10000
GROUP BY url, window_start_ms
