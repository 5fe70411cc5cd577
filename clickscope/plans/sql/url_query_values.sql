-- One row per query parameter of each click's URL, in order, split into name and value.
WITH clicks AS (SELECT DISTINCT seq, url FROM click_events WHERE url LIKE '%?%'),
pairs AS (
    SELECT seq, string_split(substr(url, strpos(url, '?') + 1), '&') AS ps FROM clicks
), each_pair AS (
    SELECT seq, CAST(i - 1 AS INTEGER) AS pos, ps[i] AS pair FROM pairs, range(1, len(ps) + 1) AS r(i)
)
SELECT seq, pos,
       CASE WHEN strpos(pair, '=') > 0 THEN substr(pair, 1, strpos(pair, '=') - 1) ELSE pair END AS name,
       CASE WHEN strpos(pair, '=') > 0 THEN substr(pair, strpos(pair, '=') + 1) ELSE '' END AS value
FROM each_pair
