-- uses: clean_user_notifications, read_marks
SELECT n.user_id, n.notification_id, min(notification_time) AS sent_at, bool_or(state = 'CLICKED') AS clicked,
    count(r.user_id) > 0 AS is_read, min(r.updated_at) AS first_read_at, clicked OR is_read AS is_success
FROM clean_user_notifications n
LEFT JOIN read_marks r ON r.user_id = n.user_id AND r.notification_id = n.notification_id
WHERE notification_time IS NOT NULL
GROUP BY n.user_id, n.notification_id
