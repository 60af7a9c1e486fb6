-- uses: id_requests, uuid_keys, event_tables, event_rows
WITH ids AS (SELECT id FROM id_requests WHERE method = 'DELETE' AND collection = 'users'),
uuids AS (SELECT uuid FROM uuid_keys WHERE kind = 'user' AND id IN (FROM ids)),
counts (table_name, rows_before, rows_removed) AS (
    SELECT 'app_users', count(*), count(*) FILTER (id IN (FROM ids)) FROM app_users
    UNION ALL SELECT 'groups_users_user', count(*), count(*) FILTER (users_id IN (FROM ids)) FROM groups_users_user
    UNION ALL SELECT 'activities', count(*), count(*) FILTER (user_id IN (FROM ids)) FROM activities
    UNION ALL SELECT 'notification_states', count(*), count(*) FILTER (user_id IN (FROM ids)) FROM notification_states
    UNION ALL
    SELECT 'relationships', count(*), count(*) FILTER (from_user_id IN (FROM ids) OR to_user_id IN (FROM ids))
    FROM relationships
    UNION ALL
    SELECT table_name, count(cells), count(*) FILTER (lower(user_id) IN (FROM uuids))
    FROM event_tables LEFT JOIN event_rows USING (table_name)
    GROUP BY table_name
)
SELECT *, rows_before - rows_removed AS rows_after FROM counts
