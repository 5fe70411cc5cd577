-- Clicks per lateness class for 10 s windows, d = 2 s, L = 10 min.
WITH clicks AS (SELECT DISTINCT seq, ts_ms FROM click_events),
marked AS (
    SELECT ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS e,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS w
    FROM clicks
)
SELECT CASE WHEN w IS NULL OR w < e THEN 'on_time' WHEN w < e + 600000 THEN 'late' ELSE 'too_late' END AS kind,
       count(*) AS clicks
FROM marked GROUP BY 1
