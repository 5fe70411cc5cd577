-- 'Mary' gives her name; 'Bob' gives name, URL and timestamp text; others nothing.
WITH clicks AS (SELECT DISTINCT seq, "user", url, ts_ms FROM click_events)
SELECT seq, CAST(0 AS INTEGER) AS pos, "user" AS value FROM clicks WHERE "user" IN ('Mary', 'Bob')
UNION ALL
SELECT seq, CAST(1 AS INTEGER), coalesce(url, 'null') FROM clicks WHERE "user" = 'Bob'
UNION ALL
SELECT seq, CAST(2 AS INTEGER), CAST(ts_ms AS VARCHAR) FROM clicks WHERE "user" = 'Bob'
