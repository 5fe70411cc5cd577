-- Raw click lines split on ',', the first three fields trimmed of characters up to U+0020,
-- the third a whole signed 64-bit decimal number.
WITH parsed AS (
    SELECT line_id, line, parts,
           len(parts) >= 3 AND regexp_full_match(regexp_replace(parts[3], '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g'), '[+-]?[0-9]+')
               AND TRY_CAST(regexp_replace(parts[3], '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL AS ok,
           regexp_replace(parts[1], '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g') AS u,
           regexp_replace(parts[2], '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g') AS l,
           TRY_CAST(regexp_replace(parts[3], '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g') AS BIGINT) AS t
    FROM (SELECT line_id, line, string_split(line, ',') AS parts FROM click_lines)
)
SELECT line_id, ok,
       CASE WHEN ok THEN u END AS "user", CASE WHEN ok THEN l END AS url, CASE WHEN ok THEN t END AS ts_ms
FROM parsed
