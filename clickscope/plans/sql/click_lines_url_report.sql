-- Hourly URL views from raw lines (d = 10 min, late clicks dropped), as UrlViewCount text.
WITH parsed AS (
    SELECT line_id, line, parts,
           len(parts) >= 3 AND regexp_full_match(regexp_replace(parts[3], '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g'), '[+-]?[0-9]+')
               AND TRY_CAST(regexp_replace(parts[3], '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL AS ok,
           regexp_replace(parts[1], '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g') AS u,
           regexp_replace(parts[2], '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g') AS l,
           TRY_CAST(regexp_replace(parts[3], '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g') AS BIGINT) AS t
    FROM (SELECT line_id, line, string_split(line, ',') AS parts FROM click_lines)
),
marked AS (
    SELECT l AS url, t - (((t % 3600000) + 3600000) % 3600000) AS ws,
           max(t) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000 AS w
    FROM parsed WHERE ok
), counts AS (
    SELECT url, ws, count(*) AS n FROM marked WHERE w IS NULL OR w < ws + 3600000 GROUP BY url, ws
)
SELECT url, ws AS window_start_ms, n AS view_count,
       'UrlViewCount{url=''' || coalesce(url, 'null') || ''', count=' || CAST(n AS VARCHAR)
       || ', windowStart=' || regexp_replace(strftime(epoch_ms(ws), '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '')
       || ', windowEnd=' || regexp_replace(strftime(epoch_ms(ws + 3600000), '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '')
       || '}' AS line
FROM counts
