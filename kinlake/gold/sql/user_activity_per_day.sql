-- uses: dated_events, dated_messages, dated_purchases
WITH visits AS (
    SELECT user_id, date, count(DISTINCT session_id) AS sessions,
        epoch_us(max(event_time)) - epoch_us(min(event_time)) AS span
    FROM dated_events
    GROUP BY ALL
),
sent AS (SELECT user_id, date, count(*) AS messages FROM dated_messages GROUP BY ALL),
spent AS (SELECT user_id, date, sum(cents) AS cents FROM dated_purchases GROUP BY ALL)
SELECT
    user_id,
    date,
    coalesce(sessions, 0)::INT AS total_nbr_connexion,
    coalesce(span, 0) AS total_spend_time,
    coalesce(messages, 0)::INT AS total_message_send_this_day,
    coalesce(cents, 0) / 100 AS total_money_spend
FROM visits FULL JOIN sent USING (user_id, date) FULL JOIN spent USING (user_id, date)
