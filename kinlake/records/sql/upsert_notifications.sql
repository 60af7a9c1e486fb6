-- uses: validate_notification_records
SELECT DISTINCT ON (notification_id) notification_id, user_id, type, message, is_read, created_at, request_id
FROM validate_notification_records JOIN api_requests USING (request_id)
WHERE is_valid
ORDER BY received_at DESC, request_id DESC
