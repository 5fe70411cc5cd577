-- Each user's page views at every 10 s tick after the first-arriving click, below the greatest
-- event time, where a tick fires at the first click whose event time passes it: a click counts
-- when the greatest event time up to and including it is at or below the tick.
WITH clicks AS (SELECT DISTINCT seq, "user", ts_ms FROM click_events),
progressed AS (
    SELECT seq, "user", ts_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
    FROM clicks
),
horizon AS (SELECT max(ts_ms) AS g FROM clicks),
users AS (SELECT "user", first(ts_ms ORDER BY seq) AS t0 FROM clicks GROUP BY "user"),
sized AS (
    SELECT u."user", u.t0, greatest(0, (h.g - u.t0 - 1) // 10000) AS n_ticks FROM users u, horizon h
),
marks AS (
    SELECT s."user", greatest(1, (c.p - s.t0 + 9999) // 10000) AS k, 1 AS n, 0 AS is_tick
    FROM progressed c JOIN sized s ON c."user" IS NOT DISTINCT FROM s."user"
    UNION ALL
    SELECT "user", unnest(range(1, n_ticks + 1)) AS k, 0 AS n, 1 AS is_tick FROM sized
),
cum AS (
    SELECT "user", k, is_tick,
           sum(n) OVER (PARTITION BY "user" ORDER BY k, is_tick ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv
    FROM marks
)
SELECT c."user", s.t0 + c.k * 10000 AS tick_ms, CAST(c.pv AS BIGINT) AS pv
FROM cum c JOIN sized s ON c."user" IS NOT DISTINCT FROM s."user"
WHERE c.is_tick = 1
