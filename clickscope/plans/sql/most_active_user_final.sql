-- The user with the most clicks; ties go to the user whose last click came latest.
WITH per_user AS (
    SELECT "user", count(DISTINCT seq) AS c, max(seq) AS last_seq FROM click_events GROUP BY "user"
)
SELECT "user" AS leader_user, c AS leader_count, last_seq AS reached_seq
FROM per_user ORDER BY c DESC, last_seq DESC LIMIT 1
