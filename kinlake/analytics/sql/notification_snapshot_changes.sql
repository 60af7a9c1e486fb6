WITH changes AS (
    SELECT user_id, notification_id, state, coalesce(modified_at, notification_time) AS changed_at
    FROM user_notifications
    WHERE user_id <> '' AND notification_id <> '' AND state <> ''
),
older AS (
    SELECT DISTINCT ON (user_id, notification_id) * FROM changes
    WHERE changed_at < TIMESTAMPTZ '2024-01-24 00:00:00+00' ORDER BY changed_at DESC, state DESC
),
newer AS (
    SELECT DISTINCT ON (user_id, notification_id) * FROM changes
    WHERE changed_at < TIMESTAMPTZ '2024-01-31 00:00:00+00' ORDER BY changed_at DESC, state DESC
)
SELECT user_id, notification_id, if(older.state IS NULL, 'insert', 'update') AS change,
    older.state AS old_state, newer.state AS new_state, newer.changed_at
FROM newer LEFT JOIN older USING (user_id, notification_id)
WHERE older.state IS DISTINCT FROM newer.state
