-- uses: user_activity_per_day
SELECT user_id, count(*) AS active_days, max(date) AS last_active, sum(total_nbr_connexion)::BIGINT AS sessions,
    sum(total_message_send_this_day)::BIGINT AS messages, sum((total_money_spend * 100)::HUGEINT) AS cents
FROM user_activity_per_day
GROUP BY user_id
