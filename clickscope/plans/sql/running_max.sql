-- Running max of the event time per user; the URL stays that of the user's first click.
WITH clicks AS (SELECT DISTINCT seq, "user", url, ts_ms FROM click_events)
SELECT seq, "user",
       first(url ORDER BY seq) OVER (PARTITION BY "user") AS first_url,
       max(ts_ms) OVER (PARTITION BY "user" ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ts_ms
FROM clicks
