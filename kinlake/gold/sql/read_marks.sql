-- The marks that say "read", under the event store's ids.
-- uses: uuid_keys
SELECT u.uuid AS user_id, n.uuid AS notification_id, s.updated_at
FROM notification_states s
JOIN uuid_keys u ON u.kind = 'user' AND u.id = s.user_id
JOIN uuid_keys n ON n.kind = 'notification' AND n.id = s.notification_id
WHERE lower(s.status) = 'read'
