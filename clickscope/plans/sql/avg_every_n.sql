-- On each user's 5th, 10th... click, the truncated mean event time of those five clicks.
WITH clicks AS (SELECT DISTINCT seq, "user", ts_ms FROM click_events),
numbered AS (
    SELECT "user", seq, ts_ms, (row_number() OVER (PARTITION BY "user" ORDER BY seq) - 1) // 5 + 1 AS group_no
    FROM clicks
)
SELECT "user", group_no, max(seq) AS last_seq,
       CAST(trunc(sum(CAST(ts_ms AS HUGEINT)) / 5) AS BIGINT) AS avg_ts_ms
FROM numbered GROUP BY "user", group_no HAVING count(*) = 5
