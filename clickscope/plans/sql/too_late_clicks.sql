-- Parsed clicks past their 10 s window's 10 min allowed lateness (d = 2 s), in line order.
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
    SELECT line_id, u AS "user", l AS url, t AS ts_ms,
           t - (((t % 10000) + 10000) % 10000) + 10000 AS window_end_ms,
           max(t) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS w
    FROM parsed WHERE ok
)
SELECT line_id, "user", url, ts_ms, window_end_ms FROM marked WHERE w >= window_end_ms + 600000
