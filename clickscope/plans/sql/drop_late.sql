-- Clicks whose 10 s window had not fired when they arrived (d = 0, no allowed lateness).
WITH clicks AS (SELECT DISTINCT seq, "user", url, ts_ms FROM click_events),
marked AS (
    SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM clicks
)
SELECT seq, "user", url, ts_ms FROM marked
WHERE m IS NULL OR m < ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000
