-- uses: upsert_notifications, id_requests
SELECT * EXCLUDE (request_id)
FROM upsert_notifications
WHERE user_id IN (SELECT id FROM id_requests WHERE method = 'GET' AND collection = 'notifications')
