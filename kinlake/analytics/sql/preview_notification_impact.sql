-- uses: notif_impact_per_day
SELECT * FROM notif_impact_per_day ORDER BY user_id, content_notif, notif_date, is_success LIMIT 10
