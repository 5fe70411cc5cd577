-- Label '1' holds users, '2' URLs, 'filter' the URLs of Mary's clicks.
WITH clicks AS (SELECT DISTINCT seq, "user", url FROM click_events)
SELECT '1' AS label, seq, "user" AS value FROM clicks
UNION ALL SELECT '2', seq, url FROM clicks
UNION ALL SELECT 'filter', seq, url FROM clicks WHERE "user" = 'Mary'
