-- Occurrences of each token of String.split(" ") over all lines.
WITH prepared AS (
    SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS parts
    FROM text_lines
), words AS (SELECT unnest(parts) AS word FROM prepared)
SELECT word, count(*) AS word_count FROM words GROUP BY word
