-- One row per arrival position.
SELECT DISTINCT seq, "user", url, ts_ms, arrival_ms, shard FROM click_events
