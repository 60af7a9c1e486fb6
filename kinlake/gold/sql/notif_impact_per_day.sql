-- uses: attach_read_state, reconstruct_sessions
SELECT n.user_id, content AS content_notif, notification_time::DATE AS notif_date, is_success,
    coalesce(sum(duration), 0)::BIGINT AS time_spend_after_success
FROM attach_read_state n
LEFT JOIN reconstruct_sessions s
    ON s.user_id = n.user_id AND session_date = notification_time::DATE AND session_start >= notification_time
WHERE notification_time IS NOT NULL
GROUP BY ALL
