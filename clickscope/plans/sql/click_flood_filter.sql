WITH clicks AS (
  SELECT DISTINCT seq, "user", url, arrival_ms // 86400000 AS day FROM click_events WHERE "user" IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY "user", url, day ORDER BY seq) AS place FROM clicks)
SELECT "user", url, day, min(seq) AS first_blocked_seq, count(*) AS blocked_count FROM ranked WHERE place > 10 GROUP BY ALL
