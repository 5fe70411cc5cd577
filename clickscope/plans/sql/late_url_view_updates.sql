-- URL views per 10 s window, d = 2 s, 10 min allowed lateness: an on_time row per window
-- with on-time clicks, and a corrected count per late click.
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
    SELECT line_id, l AS url, t - (((t % 10000) + 10000) % 10000) AS ws,
           max(t) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS w
    FROM parsed WHERE ok
), kinds AS (
    SELECT *, CASE WHEN w IS NULL OR w < ws + 10000 THEN 'on_time'
                   WHEN w < ws + 10000 + 600000 THEN 'late' ELSE 'too_late' END AS kind
    FROM marked
), on_time AS (
    SELECT url, ws, count(*) AS n FROM kinds WHERE kind = 'on_time' GROUP BY url, ws
), late AS (
    SELECT line_id, url, ws,
           count(*) OVER (PARTITION BY url, ws ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
    FROM kinds WHERE kind = 'late'
)
SELECT url, ws AS window_start_ms, ws + 10000 AS window_end_ms, 'on_time' AS kind, n AS view_count,
       CAST(NULL AS BIGINT) AS trigger_line_id
FROM on_time
UNION ALL
SELECT l.url, l.ws, l.ws + 10000, 'late', coalesce(o.n, 0) + l.m, l.line_id
FROM late l LEFT JOIN on_time o ON l.url IS NOT DISTINCT FROM o.url AND l.ws = o.ws
