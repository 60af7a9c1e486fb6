SELECT groups_id::VARCHAR AS groups_id, users_id::VARCHAR AS users_id
FROM groups_users_user
WHERE groups_id IS NOT NULL AND users_id IS NOT NULL
