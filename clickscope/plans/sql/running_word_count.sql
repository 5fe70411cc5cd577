-- Every intermediate count 1..n of each token.
WITH prepared AS (
    SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS parts
    FROM text_lines
), words AS (SELECT unnest(parts) AS word FROM prepared),
counts AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT word, CAST(unnest(range(1, n + 1)) AS BIGINT) AS running_count FROM counts
