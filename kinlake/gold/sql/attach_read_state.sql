-- uses: clean_user_notifications, read_marks
SELECT *,
    state = 'CLICKED' OR EXISTS (
        FROM read_marks r WHERE r.user_id = n.user_id AND r.notification_id = n.notification_id
    ) AS is_success
FROM clean_user_notifications n
