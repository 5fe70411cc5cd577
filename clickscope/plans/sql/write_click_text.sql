-- Each click rendered as Event{user='U', url='L', timestamp=T}, T in UTC with the
-- millisecond fraction's trailing zeros removed, one digit kept.
WITH clicks AS (SELECT DISTINCT seq, "user", url, ts_ms FROM click_events)
SELECT seq,
       'Event{user=''' || coalesce("user", 'null') || ''', url=''' || coalesce(url, 'null') || ''', timestamp='
       || regexp_replace(strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '') || '}' AS line
FROM clicks
