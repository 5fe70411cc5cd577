-- Each shard's clicks in arrival order, in full chunks of ten; the partial last chunk is held.
WITH clicks AS (SELECT DISTINCT seq, shard FROM click_events),
numbered AS (
    SELECT shard, seq, row_number() OVER (PARTITION BY shard ORDER BY seq) AS rn,
           count(*) OVER (PARTITION BY shard) AS total
    FROM clicks
)
SELECT shard, (rn - 1) // 10 + 1 AS chunk_no, CAST((rn - 1) % 10 + 1 AS INTEGER) AS position, seq
FROM numbered WHERE (rn - 1) // 10 + 1 <= total // 10
