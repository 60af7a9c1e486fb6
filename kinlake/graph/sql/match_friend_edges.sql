SELECT from_user_id, a.email AS from_email, relationship_type, r.created_at, to_user_id, b.email AS to_email
FROM relationships r LEFT JOIN app_users a ON a.id = from_user_id LEFT JOIN app_users b ON b.id = to_user_id
WHERE relationship_type = 'FRIEND'
ORDER BY from_user_id, to_user_id, r.created_at NULLS LAST
LIMIT 25
