-- URL views per 10 s window over the click log, d = 2 s, 10 min allowed lateness: an on_time
-- row per window with on-time clicks, and a corrected count per late click.
WITH clicks AS (SELECT DISTINCT seq, url, ts_ms FROM click_events),
marked AS (
    SELECT seq, url, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS ws,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS w
    FROM clicks
), kinds AS (
    SELECT *, CASE WHEN w IS NULL OR w < ws + 10000 THEN 'on_time'
                   WHEN w < ws + 10000 + 600000 THEN 'late' ELSE 'too_late' END AS kind
    FROM marked
), on_time AS (
    SELECT url, ws, count(*) AS n FROM kinds WHERE kind = 'on_time' GROUP BY url, ws
), late AS (
    SELECT seq, url, ws,
           count(*) OVER (PARTITION BY url, ws ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
    FROM kinds WHERE kind = 'late'
)
SELECT url, ws AS window_start_ms, ws + 10000 AS window_end_ms, 'on_time' AS kind, n AS view_count,
       CAST(NULL AS BIGINT) AS trigger_seq
FROM on_time
UNION ALL
SELECT l.url, l.ws, l.ws + 10000, 'late', coalesce(o.n, 0) + l.m, l.seq
FROM late l LEFT JOIN on_time o ON l.url IS NOT DISTINCT FROM o.url AND l.ws = o.ws
