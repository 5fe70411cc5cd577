-- Every line with its id and its text, unchanged.
SELECT line_id, line AS value FROM text_lines
