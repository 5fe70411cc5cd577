WITH clicks AS (
  SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS greatest
  FROM (SELECT DISTINCT seq, "user", ts_ms FROM click_events)),
kept AS (SELECT * FROM clicks WHERE greatest IS NULL OR greatest - 1000 < ts_ms + 1800000),
marked AS (
  SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) > 1800000, true) AS opens FROM kept),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY "user" ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT "user", min(ts_ms) AS session_start_ms, max(ts_ms) + 1800000 AS session_end_ms, count(*) AS view_count
FROM numbered GROUP BY "user", session
