-- uses: dated_messages
WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start, *
    FROM dated_messages
),
counts AS (SELECT window_start, group_id, count(DISTINCT message_id) AS messages FROM windowed GROUP BY ALL)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY messages DESC, group_id))::INT AS rank,
    group_id, messages
FROM counts
QUALIFY rank <= 10
