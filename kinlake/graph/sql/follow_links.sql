SELECT DISTINCT from_user_id AS src, to_user_id AS dst
FROM relationships
WHERE relationship_type = 'FOLLOW' AND from_user_id <> to_user_id
