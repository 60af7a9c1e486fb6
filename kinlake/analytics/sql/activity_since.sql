-- uses: user_activity_per_day
SELECT * FROM user_activity_per_day WHERE date >= DATE '2024-01-01' ORDER BY total_message_send_this_day DESC
