-- uses: uuid_keys, dated_messages
WITH links AS (
    SELECT DISTINCT groups_id, uuid AS member FROM groups_users_user JOIN uuid_keys ON kind = 'user' AND id = users_id
),
chat AS (
    SELECT g.id AS group_id, date, count(*) AS messages, count(DISTINCT user_id) AS senders,
        count(DISTINCT member) AS member_senders
    FROM dated_messages m
    JOIN uuid_keys g ON g.kind = 'group' AND g.uuid = m.group_id
    LEFT JOIN links ON groups_id = g.id AND member = user_id
    GROUP BY g.id, date
),
outings AS (
    SELECT group_id, created_at::DATE AS date, count(*) AS created
    FROM activities
    WHERE title <> '' AND created_at IS NOT NULL AND group_id IN (SELECT id FROM app_groups)
    GROUP BY ALL
),
days AS (SELECT * FROM chat FULL JOIN outings USING (group_id, date))
SELECT group_id, date, coalesce(messages, 0) AS messages, coalesce(senders, 0) AS senders,
    coalesce(member_senders, 0) AS member_senders,
    (SELECT count(*) FROM links WHERE groups_id = days.group_id) AS members,
    coalesce(created, 0) AS activities_created
FROM days
