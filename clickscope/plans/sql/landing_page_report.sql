WITH clicks AS (SELECT DISTINCT seq, "user", url, ts_ms FROM click_events WHERE "user" IS NOT NULL),
steps AS (
  SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) > 1800000, true) AS begins FROM clicks),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) AS visit FROM steps),
visits AS (
  SELECT max(CASE WHEN begins THEN url END) AS url, count(*) AS clicks, coalesce(bool_or(url = './cart'), false) AS carted
  FROM numbered GROUP BY "user", visit)
SELECT url, count(*) AS visit_count, count(*) FILTER (clicks = 1) AS bounce_count, count(*) FILTER (carted) AS cart_count,
       CAST(sum(clicks) AS BIGINT) AS click_count
FROM visits GROUP BY url
