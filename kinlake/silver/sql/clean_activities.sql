-- uses: readable_times
SELECT id, group_id, user_id, nullif(activity_type, '') AS activity_type, title,
    nullif(description, '') AS description, nullif(location, '') AS location, instant AS scheduled_at,
    nullif(status, '') AS status, created_at
FROM activities JOIN readable_times ON text = scheduled_at
WHERE title <> '' AND instant <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
