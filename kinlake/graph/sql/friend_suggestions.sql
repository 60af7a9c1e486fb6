-- uses: friend_arcs
WITH barred AS (
    FROM friend_arcs
    UNION
    SELECT unnest([from_user_id, to_user_id]), unnest([to_user_id, from_user_id])
    FROM relationships
    WHERE relationship_type = 'BLOCKED'
)
SELECT a.src AS user_id, b.dst AS suggested_id, count(*) AS mutual_friends,
    (row_number() OVER (PARTITION BY a.src ORDER BY mutual_friends DESC, b.dst))::INT AS rank
FROM friend_arcs a
JOIN friend_arcs b ON b.src = a.dst AND b.dst <> a.src
ANTI JOIN barred ON barred.src = a.src AND barred.dst = b.dst
GROUP BY a.src, b.dst
QUALIFY rank <= 10
