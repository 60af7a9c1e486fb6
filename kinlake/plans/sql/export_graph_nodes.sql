SELECT from_user_id AS id FROM relationships UNION SELECT to_user_id FROM relationships
