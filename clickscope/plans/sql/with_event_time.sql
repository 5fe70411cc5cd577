-- Each click's event time as a UTC instant at millisecond precision.
SELECT DISTINCT seq, ts_ms, epoch_ms(ts_ms) AS event_time FROM click_events
