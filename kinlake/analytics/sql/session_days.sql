-- Each session's share of every UTC date on which it is open.
-- uses: reconstruct_sessions
WITH days AS (
    SELECT *, unnest(range(date_trunc('day', session_start), session_end, INTERVAL 1 DAY)) AS midnight
    FROM reconstruct_sessions
    WHERE duration > 0
)
SELECT user_id, midnight::DATE AS date, greatest(session_start, midnight) AS opens,
    least(session_end, midnight + INTERVAL 1 DAY) AS closes
FROM days
