-- Tokens of String.split(" "): U+0020 only; leading and inner empties kept, trailing dropped.
WITH prepared AS (
    SELECT line_id,
           CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS parts
    FROM text_lines
)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS word
FROM prepared, range(1, len(parts) + 1) AS r(i)
