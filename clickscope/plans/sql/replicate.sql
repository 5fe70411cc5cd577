-- Every click once in each of four partitions.
WITH clicks AS (SELECT DISTINCT seq FROM click_events)
SELECT seq, CAST(p AS INTEGER) AS partition_id FROM clicks, range(0, 4) AS r(p)
