-- uses: reconstruct_sessions, dated_messages, dated_purchases
WITH actions AS (
    SELECT user_id, created_at AS moment, message_id, NULL AS cents FROM dated_messages
    UNION ALL SELECT user_id, purchase_time, NULL, cents FROM dated_purchases
)
SELECT session_id, s.user_id, count(message_id) AS messages, count(cents) AS purchases,
    coalesce(sum(cents), 0) / 100 AS spend
FROM reconstruct_sessions s
LEFT JOIN actions a ON a.user_id = s.user_id AND moment BETWEEN session_start AND session_end
GROUP BY ALL
