-- uses: validate_message_records
SELECT DISTINCT ON (conversation_id, message_id) conversation_id, message_id, sender_id, content, created_at, request_id
FROM validate_message_records JOIN api_requests USING (request_id)
WHERE is_valid
ORDER BY received_at DESC, request_id DESC
