-- PV, exact UV and truncated PV/UV per 10 s window sliding by 2 s; lateness judged per window.
WITH clicks AS (
    SELECT DISTINCT seq, "user", ts_ms FROM click_events
), marked AS (
    SELECT "user", ts_ms,
           ts_ms - (((ts_ms % 2000) + 2000) % 2000) AS last_start,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms
    FROM clicks
), windows AS (
    SELECT "user", last_start - k * 2000 AS window_start_ms, watermark_ms
    FROM marked, range(0, 5) AS r(k)
), kept AS (
    SELECT * FROM windows
    WHERE watermark_ms IS NULL OR watermark_ms < window_start_ms + 10000
)
SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms,
       count(*) AS pv, count(DISTINCT coalesce("user", '') || CASE WHEN "user" IS NULL THEN '#' ELSE '' END) AS uv,
       CAST(count(*) // count(DISTINCT coalesce("user", '') || CASE WHEN "user" IS NULL THEN '#' ELSE '' END) AS DOUBLE) AS pv_per_uv
FROM kept GROUP BY window_start_ms
