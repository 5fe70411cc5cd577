-- Per user: URL of the first click and the greatest event time.
WITH clicks AS (SELECT DISTINCT seq, "user", url, ts_ms FROM click_events)
SELECT "user", first(url ORDER BY seq) AS first_url, max(ts_ms) AS max_ts_ms
FROM clicks GROUP BY "user"
