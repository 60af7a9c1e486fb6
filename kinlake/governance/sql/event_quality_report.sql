-- uses: event_tables, event_rows
WITH conflicts AS (
    SELECT table_name
    FROM event_rows
    WHERE record_id <> ''
    GROUP BY table_name, record_id
    HAVING if(table_name = 'user_session_events', count(DISTINCT nullif(user_id, '')), count(DISTINCT cells)) > 1
)
SELECT
    t.table_name,
    count(cells) AS row_count,
    count(cells) - count(nullif(user_id, '')) AS missing_user,
    count(cells) - count(nullif(record_id, '')) AS missing_id,
    count(cells) - count(moment) AS missing_time,
    count(*) FILTER (moment > TIMESTAMPTZ '2024-01-31 00:00:00+00') AS future_time,
    count(cells) - count(DISTINCT cells) AS repeated_rows,
    (SELECT count(*) FROM conflicts c WHERE c.table_name = t.table_name) AS conflicting_ids
FROM event_tables t LEFT JOIN event_rows r ON r.table_name = t.table_name
GROUP BY t.table_name
