-- The flagship URL window counts rendered as UrlViewCount text in UTC.
WITH clicks AS (
    SELECT DISTINCT seq, url, ts_ms FROM click_events
), marked AS (
    SELECT url, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS ws,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM clicks
), counts AS (
    SELECT url, ws, count(*) AS n FROM marked WHERE m IS NULL OR m < ws + 10000 GROUP BY url, ws
)
SELECT url, ws AS window_start_ms,
       'UrlViewCount{url=''' || coalesce(url, 'null') || ''', count=' || CAST(n AS VARCHAR)
       || ', windowStart=' || regexp_replace(strftime(epoch_ms(ws), '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '')
       || ', windowEnd=' || regexp_replace(strftime(epoch_ms(ws + 10000), '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '')
       || '}' AS line
FROM counts
