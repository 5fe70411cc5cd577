-- Per-user profile: count, first and last arrival, first URL, latest event and its URL.
WITH clicks AS (SELECT DISTINCT seq, "user", url, ts_ms FROM click_events),
best AS (SELECT "user", arg_max(seq, (ts_ms, -seq)) AS best_seq FROM clicks GROUP BY "user"),
agg AS (
    SELECT "user", count(*) AS clicks, min(seq) AS first_seq, max(seq) AS last_seq,
           first(url ORDER BY seq) AS first_url, max(ts_ms) AS max_ts_ms
    FROM clicks GROUP BY "user"
)
SELECT a."user", a.clicks, a.first_seq, a.last_seq, a.first_url, a.max_ts_ms, c.url AS max_ts_url
FROM agg a JOIN best b ON a."user" IS NOT DISTINCT FROM b."user" JOIN clicks c ON c.seq = b.best_seq
