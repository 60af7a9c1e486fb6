-- The event store's UUID for every integer id of a user, group or notification.
WITH ids AS (
    SELECT 'user' AS kind, id FROM app_users
    UNION SELECT 'user', user_id FROM notification_states
    UNION SELECT 'user', users_id FROM groups_users_user
    UNION SELECT 'user', TRY_CAST(path[8:] AS BIGINT) FROM api_requests WHERE path LIKE '/users/%'
    UNION SELECT 'user', unnest([from_user_id, to_user_id]) FROM relationships
    UNION SELECT 'group', id FROM app_groups
    UNION SELECT 'notification', notification_id FROM notification_states
),
digests AS (
    SELECT kind, id, sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode(kind || '-' || id)) AS digest
    FROM ids
    WHERE id IS NOT NULL
)
SELECT
    kind,
    id,
    concat_ws(
        '-', digest[1:8], digest[9:12], '5' || digest[14:16],
        ['8', '9', 'a', 'b'][('0x' || digest[17])::INT % 4 + 1] || digest[18:20], digest[21:32]
    ) AS uuid
FROM digests
