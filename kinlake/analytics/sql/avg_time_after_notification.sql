-- A hundredth of a minute is 600000 microseconds.
-- uses: notif_impact_per_day
WITH days AS (
    SELECT notif_date, sum(time_spend_after_success) AS total, count(*) AS n FROM notif_impact_per_day GROUP BY ALL
)
SELECT notif_date, sign(total) * ((abs(total) + n * 300000) // (n * 600000)) / 100 AS avg_time_spent_minutes
FROM days
ORDER BY notif_date DESC
LIMIT 10
