SELECT * FROM user_session_events WHERE user_id <> '' AND session_id <> '' AND event_type IN ('START', 'END')
