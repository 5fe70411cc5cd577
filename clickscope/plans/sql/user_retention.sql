WITH days AS (
  SELECT DISTINCT "user", CAST(floor(ts_ms / 86400000) AS BIGINT) AS active_day FROM click_events WHERE "user" IS NOT NULL),
cohorts AS (SELECT active_day, min(active_day) OVER (PARTITION BY "user") AS cohort_day FROM days)
SELECT cohort_day, active_day, count(*) AS user_count FROM cohorts GROUP BY ALL
