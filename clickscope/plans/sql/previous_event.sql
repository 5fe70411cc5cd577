-- For each click, the same user's previous click by arrival order.
WITH clicks AS (SELECT DISTINCT seq, "user", url, ts_ms FROM click_events)
SELECT seq, "user",
       lag(seq) OVER w AS prev_seq, lag(url) OVER w AS prev_url, lag(ts_ms) OVER w AS prev_ts_ms
FROM clicks
WINDOW w AS (PARTITION BY "user" ORDER BY seq)
