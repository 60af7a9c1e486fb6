WITH visits AS (
    SELECT n.user_id, notification_id, content, notification_time, min(event_time) AS visit
    FROM user_notifications n
    LEFT JOIN (FROM user_session_events WHERE event_type = 'START' AND session_id <> '') e
        ON e.user_id = n.user_id AND event_time BETWEEN notification_time AND notification_time + INTERVAL 1 HOUR
    WHERE n.user_id <> '' AND notification_id <> '' AND content <> '' AND notification_time IS NOT NULL
    GROUP BY ALL
),
outcomes AS (
    SELECT content, visit, EXISTS (
        FROM user_purchases p
        WHERE p.user_id = v.user_id AND purchase_id <> '' AND isfinite(amount) AND amount > 0
            AND purchase_time BETWEEN visit AND visit + INTERVAL 24 HOUR
    ) AS bought
    FROM visits v
)
SELECT content, count(*) AS sends, count(visit) AS visited, count(*) FILTER (bought) AS converted
FROM outcomes
GROUP BY content
