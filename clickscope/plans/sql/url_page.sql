-- The page of each click's URL: the text before its query string.
WITH clicks AS (SELECT DISTINCT seq, url FROM click_events)
SELECT seq, CASE WHEN url IS NULL THEN NULL ELSE split_part(url, '?', 1) END AS page FROM clicks
