WITH clicks AS (SELECT DISTINCT seq, "user", url, ts_ms FROM click_events),
carts AS (SELECT DISTINCT "user", ts_ms AS cart_ms FROM clicks WHERE url = './cart' AND "user" IS NOT NULL),
views AS (
  SELECT v.url, c.cart_ms - v.ts_ms AS pause
  FROM (SELECT * FROM clicks WHERE starts_with(url, './prod?id=')) v
  ASOF LEFT JOIN carts c ON v."user" = c."user" AND v.ts_ms < c.cart_ms)
SELECT url, count(*) AS view_count, count(*) FILTER (pause <= 1800000) AS carted_count FROM views GROUP BY url
