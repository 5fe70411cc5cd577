-- The clicks of user 'Mary', compared exactly.
SELECT DISTINCT seq, "user", url, ts_ms FROM click_events WHERE "user" = 'Mary'
