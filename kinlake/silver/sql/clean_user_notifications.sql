SELECT *
FROM user_notifications
WHERE user_id <> '' AND notification_id <> '' AND content <> '' AND state IN ('SEEN', 'DELETED', 'CLICKED')
