-- Partition seq mod 2 of four.
SELECT DISTINCT seq, CAST(((seq % 2) + 2) % 2 AS INTEGER) AS partition_id FROM click_events
