-- uses: user_activity_per_day, notif_impact_per_day
WITH gold (table_name, event_date, user_id, duration) AS (
    SELECT 'gold_user_activity_per_day', date, user_id, total_spend_time FROM user_activity_per_day
    UNION ALL
    SELECT 'gold_notif_impact_per_day', notif_date, user_id, time_spend_after_success FROM notif_impact_per_day
)
SELECT table_name, event_date, count(*) AS row_count, count(DISTINCT user_id) AS users,
    sum(duration)::BIGINT AS total_time, count(*) AS backup_rows
FROM gold
GROUP BY ALL
