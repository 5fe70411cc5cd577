-- 'Mary' gets '<user> clicks <url>', 'Bob' gets his name, then every click its Event text.
WITH clicks AS (SELECT DISTINCT seq, "user", url, ts_ms FROM click_events)
SELECT seq, CAST(0 AS INTEGER) AS pos,
       CASE WHEN "user" = 'Mary' THEN "user" || ' clicks ' || coalesce(url, 'null') ELSE "user" END AS text
FROM clicks WHERE "user" IN ('Mary', 'Bob')
UNION ALL
SELECT seq, CAST(1 AS INTEGER) AS pos,
       'Event{user=''' || coalesce("user", 'null') || ''', url=''' || coalesce(url, 'null') || ''', timestamp='
       || regexp_replace(strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '') || '}'
FROM clicks
