WITH delays AS (
  SELECT shard, CAST(floor(arrival_ms / 3600000) AS BIGINT) AS hour, list_sort(list(arrival_ms - ts_ms)) AS ms
  FROM (SELECT DISTINCT seq, shard, arrival_ms, ts_ms FROM click_events) GROUP BY ALL)
SELECT shard, hour, len(ms) AS click_count, ms[(len(ms) * 50 + 99) // 100] AS p50_ms,
       ms[(len(ms) * 99 + 99) // 100] AS p99_ms, ms[-1] AS max_ms
FROM delays
