-- Each click projected to its user, its URL and a constant one.
SELECT DISTINCT seq, "user", url, CAST(1 AS INTEGER) AS one FROM click_events
