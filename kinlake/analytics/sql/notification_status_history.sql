-- uses: settled_marks
WITH turns AS (
    FROM settled_marks
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY user_id, notification_id ORDER BY updated_at)
)
SELECT user_id, notification_id, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY user_id, notification_id ORDER BY updated_at) AS valid_to,
    status, valid_to IS NULL AS is_current
FROM turns
