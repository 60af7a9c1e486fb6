SELECT DISTINCT groups_id, users_id, struct_pack(id, first_name, last_name, email) AS profile
FROM groups_users_user JOIN app_users ON id = users_id
WHERE groups_id IS NOT NULL
