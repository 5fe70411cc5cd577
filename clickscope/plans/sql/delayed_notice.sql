-- An arrival notice per click, and one timer notice per distinct (user, arrival + 10 s).
WITH clicks AS (SELECT DISTINCT seq, "user", arrival_ms FROM click_events)
SELECT 'arrival' AS kind, "user", arrival_ms AS at_ms, seq FROM clicks
UNION ALL
SELECT DISTINCT 'timer' AS kind, "user", arrival_ms + 10000 AS at_ms, CAST(NULL AS BIGINT) AS seq FROM clicks
