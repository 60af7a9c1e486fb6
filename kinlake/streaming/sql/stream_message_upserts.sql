-- uses: upsert_messages, validate_message_records
SELECT m.*, writes
FROM upsert_messages m
JOIN (SELECT conversation_id, message_id, count(*) AS writes FROM validate_message_records GROUP BY ALL)
    USING (conversation_id, message_id)
