-- What the click model returns, apart from its probability.
SELECT user_id, notification_id, min(notification_time) AS sent_at, count(*) FILTER (state = 'CLICKED') > 0 AS clicked
FROM user_notifications
WHERE user_id <> '' AND notification_id <> '' AND content <> '' AND notification_time IS NOT NULL
GROUP BY user_id, notification_id
HAVING sent_at >= TIMESTAMPTZ '2024-01-17 00:00:00+00'
