-- One mark per notification and instant, with its status in lower case.
SELECT user_id, notification_id, updated_at, arg_max(lower(status), id) AS status
FROM notification_states
WHERE user_id IS NOT NULL AND notification_id IS NOT NULL AND updated_at IS NOT NULL AND status <> ''
GROUP BY ALL
