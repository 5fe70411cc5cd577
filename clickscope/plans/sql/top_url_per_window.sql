-- The most viewed URL(s) of each 10 s window of the flagship counts; ties all kept.
WITH clicks AS (
    SELECT DISTINCT seq, url, ts_ms FROM click_events
), marked AS (
    SELECT url, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS ws,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM clicks
), counts AS (
    SELECT url, ws, count(*) AS n FROM marked WHERE m IS NULL OR m < ws + 10000 GROUP BY url, ws
)
SELECT ws AS window_start_ms, ws + 10000 AS window_end_ms, url, n AS view_count
FROM counts QUALIFY n = max(n) OVER (PARTITION BY ws)
