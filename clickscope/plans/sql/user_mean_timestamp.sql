-- Per user: number of clicks and the truncated mean event time.
WITH clicks AS (SELECT DISTINCT seq, "user", ts_ms FROM click_events)
SELECT "user", count(*) AS clicks, CAST(trunc(sum(CAST(ts_ms AS HUGEINT)) / count(*)) AS BIGINT) AS avg_ts_ms
FROM clicks GROUP BY "user"
