SELECT * FROM notification_states WHERE user_id IS NOT NULL AND status <> ''
