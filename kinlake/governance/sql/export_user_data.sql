-- uses: uuid_keys
WITH by_id(owner, table_name, numbers, texts, times) AS (
    SELECT id, 'app_users', [id], [first_name, last_name, email, created_at], [updated_at] FROM app_users
    UNION ALL SELECT users_id, 'groups_users_user', [groups_id], [], [] FROM groups_users_user
    UNION ALL
    SELECT user_id, 'activities', [group_id], [activity_type, title, description, location, scheduled_at, status],
        [created_at]
    FROM activities
    UNION ALL SELECT user_id, 'notification_states', [notification_id], [status], [updated_at] FROM notification_states
    UNION ALL
    SELECT unnest(list_distinct([from_user_id, to_user_id])), 'relationships', [], [relationship_type], [created_at]
    FROM relationships
),
by_uuid(owner, table_name, numbers, texts, times) AS (
    SELECT user_id, 'user_purchases', [amount], [user_id, purchase_id, product_type, currency], [purchase_time]
    FROM user_purchases
    UNION ALL
    SELECT user_id, 'group_messages', [], [group_id, message_id, user_id, content], [created_at] FROM group_messages
    UNION ALL
    SELECT user_id, 'user_notifications', [], [user_id, notification_id, content, state],
        [notification_time, modified_at]
    FROM user_notifications
    UNION ALL
    SELECT user_id, 'user_session_events', [], [user_id, session_id, event_type], [event_time] FROM user_session_events
),
owned AS (
    FROM by_id
    UNION ALL
    SELECT id, table_name, numbers, texts, times FROM by_uuid JOIN uuid_keys ON kind = 'user' AND uuid = lower(owner)
)
SELECT
    owner AS user_id,
    table_name,
    count(*) AS records,
    sum(len(numbers) + len(texts) + len(times) - list_count(numbers) - list_count(texts) - list_count(times))::BIGINT
        AS null_cells,
    coalesce(sum(length(array_to_string(texts, ''))), 0)::BIGINT AS text_chars,
    max(list_max(times)) AS last_time
FROM owned
WHERE owner IN (SELECT id FROM app_users)
GROUP BY ALL
