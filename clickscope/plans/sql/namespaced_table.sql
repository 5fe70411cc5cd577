-- Every click's fields, read back through the declared table.
SELECT DISTINCT seq, "user", url, ts_ms FROM click_events
