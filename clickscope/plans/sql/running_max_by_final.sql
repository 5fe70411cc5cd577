-- Per user, the click with the greatest event time, earliest arrival on ties.
WITH clicks AS (SELECT DISTINCT seq, "user", url, ts_ms FROM click_events),
best AS (SELECT "user", arg_max(seq, (ts_ms, -seq)) AS best_seq FROM clicks GROUP BY "user")
SELECT b."user", b.best_seq, c.url AS best_url, c.ts_ms AS best_ts_ms
FROM best b JOIN clicks c ON c.seq = b.best_seq
