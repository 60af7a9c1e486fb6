-- uses: posted_objects, posted_fields
WITH records AS (
    SELECT
        request_id,
        max(as_uuid) FILTER (name = 'conversation_id') AS conversation_id,
        max(as_uuid) FILTER (name = 'message_id') AS message_id,
        max(as_integer) FILTER (name = 'sender_id') AS sender_id,
        max(as_text) FILTER (name = 'content') AS content,
        max(as_time) FILTER (name = 'created_at') AS created_at,
        if(body IS NULL, ['body'], list_filter([
            if(content IS NULL, 'content', NULL),
            if(conversation_id IS NULL, 'conversation_id', NULL),
            if(created_at IS NULL, 'created_at', NULL),
            if(message_id IS NULL, 'message_id', NULL),
            if(sender_id IS NULL, 'sender_id', NULL)
        ], lambda error: error IS NOT NULL)) AS errors
    FROM posted_objects LEFT JOIN posted_fields USING (request_id)
    WHERE path = '/messages'
    GROUP BY request_id, body
)
SELECT r.request_id, r.errors = [] AS is_valid, r.errors, valid.* EXCLUDE (request_id, errors)
FROM records r LEFT JOIN records valid ON valid.request_id = r.request_id AND valid.errors = []
