-- Each click with the watermark it met: greatest earlier event time minus one.
WITH clicks AS (SELECT DISTINCT seq, ts_ms FROM click_events)
SELECT seq, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark_ms
FROM clicks
