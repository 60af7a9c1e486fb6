WITH edges AS (
    SELECT *, coalesce(created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00', false) AS is_new
    FROM relationships
    WHERE NOT is_new OR relationship_type IN ('FRIEND', 'FOLLOW', 'BLOCKED')
),
ends AS (SELECT unnest([from_user_id, to_user_id]) AS id, unnest([true, false]) AS leaves, is_new FROM edges)
SELECT id, bool_and(is_new) AS is_new, count(*) FILTER (leaves) AS out_edges, count(*) FILTER (NOT leaves) AS in_edges
FROM ends
GROUP BY id
