WITH clicks AS (SELECT DISTINCT seq, "user", url, ts_ms FROM click_events WHERE "user" IS NOT NULL),
linked AS (
  SELECT "user", lag(url) OVER w AS from_url, url AS to_url, ts_ms - lag(ts_ms) OVER w AS pause
  FROM clicks WINDOW w AS (PARTITION BY "user" ORDER BY ts_ms, seq))
SELECT from_url, to_url, count(*) AS transition_count, count(DISTINCT "user") AS user_count
FROM linked WHERE pause <= 1800000 GROUP BY ALL
