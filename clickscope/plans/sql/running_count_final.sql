-- Clicks per user.
SELECT "user", count(DISTINCT seq) AS clicks FROM click_events GROUP BY "user"
