-- Every click in partition 0, rendered as Event text in UTC.
WITH clicks AS (SELECT DISTINCT seq, "user", url, ts_ms FROM click_events)
SELECT seq, CAST(0 AS INTEGER) AS partition_id,
       'Event{user=''' || coalesce("user", 'null') || ''', url=''' || coalesce(url, 'null') || ''', timestamp='
       || regexp_replace(strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '') || '}' AS line
FROM clicks
