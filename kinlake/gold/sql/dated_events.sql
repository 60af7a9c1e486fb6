-- uses: clean_session_events
SELECT *, event_time::DATE AS date FROM clean_session_events WHERE event_time IS NOT NULL
