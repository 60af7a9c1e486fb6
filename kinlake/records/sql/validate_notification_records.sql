-- uses: posted_objects, posted_fields
WITH records AS (
    SELECT
        request_id,
        max(as_uuid) FILTER (name = 'notification_id') AS notification_id,
        max(as_integer) FILTER (name = 'user_id') AS user_id,
        max(as_text) FILTER (name = 'type') AS kind,
        max(as_text) FILTER (name = 'message') AS message,
        max(as_boolean) FILTER (name = 'read') AS is_read,
        max(as_time) FILTER (name = 'created_at') AS created_at,
        if(body IS NULL, ['body'], list_filter([
            if(created_at IS NULL, 'created_at', NULL),
            if(message IS NULL, 'message', NULL),
            if(notification_id IS NULL, 'notification_id', NULL),
            if(is_read IS NULL, 'read', NULL),
            if(kind IS NULL, 'type', NULL),
            if(user_id IS NULL, 'user_id', NULL)
        ], lambda error: error IS NOT NULL)) AS errors
    FROM posted_objects LEFT JOIN posted_fields USING (request_id)
    WHERE path = '/notifications'
    GROUP BY request_id, body
)
SELECT r.request_id, r.errors = [] AS is_valid, r.errors, valid.* EXCLUDE (request_id, errors) RENAME (kind AS type)
FROM records r LEFT JOIN records valid ON valid.request_id = r.request_id AND valid.errors = []
