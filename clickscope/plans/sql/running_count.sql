-- Per-user running click count in arrival order; a null user is one key.
WITH clicks AS (SELECT DISTINCT seq, "user" FROM click_events)
SELECT seq, "user", count(*) OVER (PARTITION BY "user" ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clicks
FROM clicks
