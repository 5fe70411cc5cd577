-- After each click, the user with the highest running count so far; newer rows win ties.
WITH clicks AS (SELECT DISTINCT seq, "user" FROM click_events),
counted AS (
    SELECT seq, "user", count(*) OVER (PARTITION BY "user" ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
    FROM clicks
),
lead AS (
    SELECT seq, arg_max(seq, (c, seq)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS leader_seq
    FROM counted
)
SELECT l.seq, c."user" AS leader_user, c.c AS leader_count
FROM lead l JOIN counted c ON c.seq = l.leader_seq
