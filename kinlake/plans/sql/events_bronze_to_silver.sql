-- uses: extract_events_to_bronze, clean_group_messages, clean_user_notifications
-- uses: clean_user_purchases, clean_session_events
WITH silver AS (
    SELECT 'group_messages' AS table_name, user_id FROM clean_group_messages
    UNION ALL SELECT 'user_notifications', user_id FROM clean_user_notifications
    UNION ALL SELECT 'user_purchases', user_id FROM clean_user_purchases
    UNION ALL SELECT 'user_session_events', user_id FROM clean_session_events
)
SELECT table_name, row_count AS bronze_rows, count(user_id) AS silver_rows,
    row_count - count(user_id) AS dropped_rows, count(DISTINCT user_id) AS silver_users
FROM extract_events_to_bronze LEFT JOIN silver USING (table_name)
GROUP BY table_name, row_count
