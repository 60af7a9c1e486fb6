SELECT id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name, email,
    nullif(created_at, '') AS created_at, updated_at
FROM app_users
WHERE email <> ''
