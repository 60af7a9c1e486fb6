-- uses: extracted_row_counts, relational_bronze_to_silver, events_bronze_to_silver
-- uses: user_activity_per_day, clean_user_notifications, read_marks
WITH impact AS (
    SELECT DISTINCT user_id, content, notification_time::DATE, state = 'CLICKED' OR EXISTS (
        FROM read_marks r
        WHERE r.user_id = n.user_id AND r.notification_id = n.notification_id
            AND updated_at < TIMESTAMPTZ '2024-01-31 00:00:00+00'
    )
    FROM clean_user_notifications n
    WHERE notification_time IS NOT NULL
),
gold AS (
    SELECT 'user_activity_per_day' AS product, count(*) AS row_count FROM user_activity_per_day
    UNION ALL SELECT 'notif_impact_per_day', count(*) FROM impact
)
SELECT 'bronze' AS layer, table_name, row_count FROM extracted_row_counts
UNION ALL SELECT 'silver', table_name, silver_rows FROM relational_bronze_to_silver
UNION ALL SELECT 'silver', table_name, silver_rows FROM events_bronze_to_silver
UNION ALL SELECT 'gold', 'global_' || product, row_count FROM gold
UNION ALL SELECT unnest(['warehouse', 'backup']), 'gold_' || product, row_count FROM gold
