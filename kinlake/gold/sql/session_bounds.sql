-- uses: dated_events
SELECT
    session_id,
    first(user_id ORDER BY event_time, user_id) FILTER (event_type = 'START') AS user_id,
    min(event_time) FILTER (event_type = 'START') AS session_start,
    max(event_time) FILTER (event_type = 'END') AS session_end,
    epoch_us(session_end) - epoch_us(session_start) AS duration
FROM dated_events
GROUP BY session_id
