-- uses: uuid_keys, event_rows
SELECT
    u.id,
    uuid AS user_uuid,
    count(*) FILTER (table_name = 'group_messages') AS message_rows,
    count(*) FILTER (table_name = 'user_notifications') AS notification_rows,
    count(*) FILTER (table_name = 'user_purchases') AS purchase_rows,
    count(*) FILTER (table_name = 'user_session_events') AS session_event_rows
FROM app_users u JOIN uuid_keys k ON kind = 'user' AND k.id = u.id LEFT JOIN event_rows ON user_id = uuid
GROUP BY ALL
