-- uses: settled_marks
SELECT user_id, count(*) AS notifications, count(*) FILTER (status = 'unread') AS unread,
    max(updated_at) AS last_change
FROM (SELECT DISTINCT ON (user_id, notification_id) * FROM settled_marks ORDER BY updated_at DESC)
GROUP BY user_id
