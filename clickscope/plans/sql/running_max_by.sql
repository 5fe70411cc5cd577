-- After each click, the user's click so far with the greatest event time, earliest on ties.
WITH clicks AS (SELECT DISTINCT seq, "user", url, ts_ms FROM click_events),
ranked AS (
    SELECT seq, "user",
           arg_max(seq, (ts_ms, -seq)) OVER w AS best_seq
    FROM clicks
    WINDOW w AS (PARTITION BY "user" ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT r.seq, r."user", r.best_seq, c.url AS best_url, c.ts_ms AS best_ts_ms
FROM ranked r JOIN clicks c ON c.seq = r.best_seq
