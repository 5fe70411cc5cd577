WITH clicks AS (SELECT DISTINCT seq, url FROM click_events),
pages AS (
  SELECT regexp_replace(regexp_replace(url, '^[\x00-\x20]+', ''), '[\x00-\x20/]+$', '') AS page FROM clicks)
SELECT translate(page, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS page, count(*) AS view_count FROM pages GROUP BY 1
