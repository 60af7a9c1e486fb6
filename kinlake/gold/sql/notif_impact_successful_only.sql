-- uses: notif_impact_per_day
SELECT * REPLACE (if(is_success, time_spend_after_success, 0) AS time_spend_after_success) FROM notif_impact_per_day
