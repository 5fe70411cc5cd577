-- URL length in UTF-16 code units: code points plus one per code point outside the BMP.
WITH clicks AS (SELECT DISTINCT seq, url FROM click_events)
SELECT seq, CAST(length(url) + length(regexp_replace(url, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS url_length
FROM clicks
