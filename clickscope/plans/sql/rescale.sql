-- Shard rank r, position p in the shard by arrival: partition r * 2 + p mod 2.
WITH clicks AS (SELECT DISTINCT seq, shard FROM click_events),
ranks AS (SELECT shard, dense_rank() OVER (ORDER BY shard) - 1 AS r FROM (SELECT DISTINCT shard FROM clicks))
SELECT c.seq, c.shard,
       CAST(k.r * 2 + (row_number() OVER (PARTITION BY c.shard ORDER BY c.seq) - 1) % 2 AS INTEGER) AS partition_id
FROM clicks c JOIN ranks k USING (shard)
