-- Each relational row with the run date that extracts it, its empty cells, and whether that day's cleaning keeps it.
-- uses: readable_times
SELECT 'app_users' AS table_name, created_at[:10] AS run_date,
    [first_name, last_name, email, updated_at::VARCHAR] AS optional_cells,
    email <> '' AND id = min(id) OVER (PARTITION BY run_date, email)
        AND instant <= TRY_CAST(run_date AS DATE) + 1 AS is_kept
FROM app_users LEFT JOIN readable_times ON text = created_at
UNION ALL
SELECT 'app_groups', created_at[:10] AS run_date, [name, description, updated_at::VARCHAR],
    name <> '' AND id = min(id) OVER (PARTITION BY run_date, name) AND instant <= TRY_CAST(run_date AS DATE) + 1
FROM app_groups LEFT JOIN readable_times ON text = created_at
UNION ALL
SELECT 'activities', created_at::DATE::VARCHAR,
    [group_id::VARCHAR, user_id::VARCHAR, activity_type, title, description, location, scheduled_at, status],
    title <> '' AND instant <= created_at::DATE + 1
FROM activities LEFT JOIN readable_times ON text = scheduled_at
UNION ALL
SELECT 'notification_states', updated_at::DATE::VARCHAR, [user_id::VARCHAR, notification_id::VARCHAR, status],
    user_id IS NOT NULL AND status <> ''
FROM notification_states
UNION ALL
SELECT 'groups_users_user', '2024-01-30', [groups_id::VARCHAR, users_id::VARCHAR],
    groups_id IS NOT NULL AND users_id IS NOT NULL
FROM groups_users_user
