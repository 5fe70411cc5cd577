-- The raw click lines that parse, with their file, as typed clicks.
WITH parsed AS (
    SELECT line_id, line, parts,
           len(parts) >= 3 AND regexp_full_match(regexp_replace(parts[3], '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g'), '[+-]?[0-9]+')
               AND TRY_CAST(regexp_replace(parts[3], '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL AS ok,
           regexp_replace(parts[1], '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g') AS u,
           regexp_replace(parts[2], '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g') AS l,
           TRY_CAST(regexp_replace(parts[3], '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g') AS BIGINT) AS t
    FROM (SELECT line_id, line, string_split(line, ',') AS parts FROM click_lines)
)
SELECT p.line_id, c.file_name, p.u AS "user", p.l AS url, p.t AS ts_ms
FROM parsed p JOIN click_lines c ON c.line_id = p.line_id
WHERE p.ok
