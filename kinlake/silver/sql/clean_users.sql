-- uses: readable_times
SELECT id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name, email,
    instant AS created_at, updated_at
FROM app_users JOIN readable_times ON text = created_at
WHERE id IN (SELECT min(id) FROM app_users WHERE email <> '' GROUP BY email)
    AND instant <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
