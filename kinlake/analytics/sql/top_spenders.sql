-- uses: activity_per_user
SELECT user_id, cents / 100 AS total_spent, active_days,
    sign(cents) * ((2 * abs(cents) + active_days) // (2 * active_days)) / 100 AS avg_spent_per_day
FROM activity_per_user
ORDER BY cents DESC, user_id
LIMIT 20
