-- uses: relational_rows, warehouse_load
WITH stored AS (
    SELECT table_name, run_date, count(*) AS row_count FROM relational_rows WHERE is_kept GROUP BY ALL
    UNION ALL SELECT table_name, event_date::VARCHAR, row_count FROM warehouse_load
),
calendar AS (
    SELECT DATE '2024-01-01' + range::INT AS ds, unnest([
        'app_users', 'app_groups', 'activities', 'notification_states',
        'gold_user_activity_per_day', 'gold_notif_impact_per_day'
    ]) AS table_name
    FROM range(30)
)
SELECT ds, c.table_name, coalesce(row_count, 0) AS row_count
FROM calendar c LEFT JOIN stored s ON s.table_name = c.table_name AND run_date = ds::VARCHAR
