-- uses: upsert_messages
SELECT * EXCLUDE (request_id)
FROM upsert_messages
WHERE conversation_id IN (SELECT lower(path[11:]) FROM api_requests WHERE method = 'GET' AND path LIKE '/messages/%')
