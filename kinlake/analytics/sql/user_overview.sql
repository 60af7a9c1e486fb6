-- uses: uuid_keys, activity_per_user, friend_arcs, follow_links
SELECT
    u.id,
    k.uuid AS user_uuid,
    (SELECT count(DISTINCT groups_id) FROM groups_users_user WHERE users_id = u.id) AS group_count,
    (SELECT count(*) FROM friend_arcs WHERE src = u.id) AS friends,
    (SELECT count(*) FROM follow_links WHERE dst = u.id) AS followers,
    coalesce(active_days, 0) AS active_days,
    last_active,
    coalesce(messages, 0) AS messages,
    coalesce(cents, 0) / 100 AS total_spent
FROM app_users u
JOIN uuid_keys k ON k.kind = 'user' AND k.id = u.id
LEFT JOIN activity_per_user a ON a.user_id = k.uuid
