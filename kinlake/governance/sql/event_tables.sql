SELECT unnest(['group_messages', 'user_notifications', 'user_purchases', 'user_session_events']) AS table_name
