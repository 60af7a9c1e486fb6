SELECT nullif(group_id, '') AS group_id, created_at, nullif(message_id, '') AS message_id,
    nullif(user_id, '') AS user_id, nullif(content, '') AS content
FROM group_messages
