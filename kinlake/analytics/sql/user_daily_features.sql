-- uses: user_activity_per_day
WITH runs AS (
    SELECT *, date - (row_number() OVER (PARTITION BY user_id ORDER BY date))::INT AS run FROM user_activity_per_day
)
SELECT
    today.user_id,
    today.date,
    (sum(past.total_nbr_connexion) FILTER (today.date - past.date < 7))::BIGINT AS sessions_7d,
    (sum(past.total_message_send_this_day) FILTER (today.date - past.date < 7))::BIGINT AS messages_7d,
    sum((past.total_money_spend * 100)::HUGEINT) FILTER (today.date - past.date < 28) / 100 AS spend_28d,
    (count(*) FILTER (today.date - past.date < 28))::INT AS active_days_28d,
    (today.date - max(past.date) FILTER (past.date < today.date))::INT AS days_since_previous,
    (count(*) FILTER (past.run = today.run))::INT AS streak_days
FROM runs today JOIN runs past ON past.user_id = today.user_id AND past.date <= today.date
GROUP BY today.user_id, today.date
