-- uses: notif_impact_per_day
SELECT notif_date, count(*) FILTER (is_success) AS seen, count(*) AS total,
    ((20000 * seen + total) // (2 * total)) / 100 AS success_rate
FROM notif_impact_per_day
GROUP BY notif_date
ORDER BY success_rate DESC, notif_date
LIMIT 10
