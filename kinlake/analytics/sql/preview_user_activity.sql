-- uses: user_activity_per_day
SELECT * FROM user_activity_per_day ORDER BY user_id, date LIMIT 10
