-- uses: uuid_keys, event_rows
WITH known AS (
    SELECT 'user id' AS target, id::VARCHAR AS key FROM app_users
    UNION ALL SELECT 'group id', id::VARCHAR FROM app_groups
    UNION ALL SELECT 'user uuid', uuid FROM uuid_keys WHERE kind = 'user' AND id IN (SELECT id FROM app_users)
    UNION ALL SELECT 'group uuid', uuid FROM uuid_keys WHERE kind = 'group'
),
pointers (table_name, column_name, target, key) AS (
    SELECT table_name, 'user_id', 'user uuid', user_id FROM event_rows
    UNION ALL SELECT 'groups_users_user', 'users_id', 'user id', users_id::VARCHAR FROM groups_users_user
    UNION ALL SELECT 'relationships', 'from_user_id', 'user id', from_user_id::VARCHAR FROM relationships
    UNION ALL SELECT 'relationships', 'to_user_id', 'user id', to_user_id::VARCHAR FROM relationships
    UNION ALL SELECT 'activities', 'user_id', 'user id', user_id::VARCHAR FROM activities
    UNION ALL SELECT 'notification_states', 'user_id', 'user id', user_id::VARCHAR FROM notification_states
    UNION ALL SELECT 'groups_users_user', 'groups_id', 'group id', groups_id::VARCHAR FROM groups_users_user
    UNION ALL SELECT 'activities', 'group_id', 'group id', group_id::VARCHAR FROM activities
    UNION ALL SELECT 'group_messages', 'group_id', 'group uuid', group_id FROM group_messages
)
SELECT table_name, column_name, key AS missing_key, count(*) AS row_count
FROM pointers ANTI JOIN known USING (target, key)
WHERE key <> ''
GROUP BY ALL
