-- A hundredth of a minute is 600000 microseconds.
-- uses: notif_impact_per_day
WITH texts AS (
    SELECT content_notif, sum(time_spend_after_success) AS total, count(*) AS n FROM notif_impact_per_day GROUP BY ALL
)
SELECT content_notif, n AS nb_notifs,
    sign(total) * ((abs(total) + n * 300000) // (n * 600000)) / 100 AS avg_time_minutes
FROM texts
ORDER BY avg_time_minutes DESC, content_notif
LIMIT 10
