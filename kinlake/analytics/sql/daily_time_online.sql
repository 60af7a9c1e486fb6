-- uses: session_days
WITH changes AS (
    SELECT user_id, date, epoch_us(opens) AS moment, 1 AS step FROM session_days
    UNION ALL SELECT user_id, date, epoch_us(closes), -1 FROM session_days
),
stretches AS (
    SELECT user_id, date, sum(step) OVER timeline AS open_sessions, lead(moment) OVER timeline - moment AS length
    FROM changes
    WINDOW timeline AS (PARTITION BY user_id, date ORDER BY moment)
)
SELECT user_id, date, sum(length)::BIGINT AS time_online FROM stretches WHERE open_sessions > 0 GROUP BY ALL
