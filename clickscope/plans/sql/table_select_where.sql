-- User and url of the clicks of user 'Alice'.
SELECT DISTINCT seq, "user", url FROM click_events WHERE "user" = 'Alice'
