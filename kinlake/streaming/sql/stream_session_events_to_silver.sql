-- uses: dated_events
SELECT DISTINCT user_id, event_time, session_id, event_type, date AS event_date FROM dated_events
