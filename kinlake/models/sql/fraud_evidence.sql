-- The exact evidence behind each purchase's fraud score.
-- uses: clean_user_purchases, reconstruct_sessions, friend_arcs, uuid_keys
WITH purchases AS (SELECT user_id, purchase_id, min(purchase_time) AS moment FROM clean_user_purchases GROUP BY ALL)
SELECT
    p.user_id,
    p.purchase_id,
    (
        SELECT nullif(count(*), 0) - 1 FROM purchases o
        WHERE o.user_id = p.user_id AND o.moment BETWEEN p.moment - INTERVAL 10 MINUTE AND p.moment
    ) AS recent_purchases,
    if(p.moment IS NULL, NULL, EXISTS (
        FROM reconstruct_sessions s WHERE s.user_id = p.user_id AND p.moment BETWEEN session_start AND session_end
    )) AS in_session,
    (SELECT count(*) FROM friend_arcs WHERE src = k.id) AS friends,
    (
        SELECT count(DISTINCT from_user_id) FROM relationships
        WHERE relationship_type = 'BLOCKED' AND to_user_id = k.id AND from_user_id <> k.id
    ) AS blocked_by
FROM purchases p LEFT JOIN uuid_keys k ON k.kind = 'user' AND k.uuid = p.user_id
