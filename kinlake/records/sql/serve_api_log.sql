-- uses: sign_up_outcomes, created_groups, validate_message_records, validate_notification_records, id_requests
WITH requests AS (
    SELECT *, if(received_at < TIMESTAMPTZ '2024-01-01 00:00:00+00', 1, 2) AS batch FROM api_requests
),
known AS (
    SELECT request_id, received_at, as_of FROM requests, (VALUES (1), (2)) AS batches(as_of) WHERE batch <= as_of
),
stored AS (
    SELECT unnest([1, 2]) AS as_of, 'users' AS collection, id::VARCHAR AS key, NULL::BIGINT AS written_by FROM app_users
    UNION ALL
    SELECT unnest([1, 2]), 'groups', id::VARCHAR, NULL FROM app_groups
    UNION ALL
    SELECT as_of, 'users', ((SELECT coalesce(max(id), 0) FROM app_users)
        + row_number() OVER (PARTITION BY as_of ORDER BY received_at, request_id))::VARCHAR, request_id
    FROM sign_up_outcomes JOIN known USING (request_id) WHERE outcome = 'inserted'
    UNION ALL
    SELECT as_of, 'groups', ((SELECT coalesce(max(id), 0) FROM app_groups)
        + row_number() OVER (PARTITION BY as_of ORDER BY received_at, request_id))::VARCHAR, request_id
    FROM created_groups JOIN known USING (request_id)
    UNION ALL (
        SELECT DISTINCT ON (as_of, conversation_id, message_id) as_of, 'messages', conversation_id, request_id
        FROM validate_message_records JOIN known USING (request_id) WHERE is_valid
        ORDER BY received_at DESC, request_id DESC
    )
    UNION ALL (
        SELECT DISTINCT ON (as_of, notification_id) as_of, 'notifications', user_id::VARCHAR, request_id
        FROM validate_notification_records JOIN known USING (request_id) WHERE is_valid
        ORDER BY received_at DESC, request_id DESC
    )
),
reads AS (
    SELECT request_id, collection, id::VARCHAR AS key FROM id_requests
    WHERE method = 'GET' AND collection IN ('users', 'groups', 'notifications')
    UNION ALL
    SELECT request_id, 'messages', lower(path[11:]) FROM api_requests
    WHERE method = 'GET' AND regexp_full_match(path, '/messages/[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
),
outcomes AS (
    SELECT request_id, 'answered' AS outcome, count(as_of) AS records, max(written_by) AS last_write
    FROM reads JOIN requests USING (request_id)
    LEFT JOIN stored ON as_of = batch AND stored.collection = reads.collection AND stored.key = reads.key
    GROUP BY request_id
    UNION ALL BY NAME SELECT request_id, replace(outcome, 'inserted', 'stored') AS outcome FROM sign_up_outcomes
    UNION ALL BY NAME SELECT request_id, if(is_valid, 'stored', 'invalid') AS outcome FROM validate_message_records
    UNION ALL BY NAME SELECT request_id, if(is_valid, 'stored', 'invalid') AS outcome FROM validate_notification_records
    UNION ALL BY NAME
    SELECT request_id, if(request_id IN (SELECT request_id FROM created_groups), 'stored', 'invalid') AS outcome
    FROM api_requests WHERE method = 'POST' AND path = '/groups'
)
SELECT request_id, batch, coalesce(outcome, 'other') AS outcome, records, last_write
FROM requests LEFT JOIN outcomes USING (request_id)
