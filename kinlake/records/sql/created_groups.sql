-- What inserting the groups returns, apart from the generated ids.
-- uses: posted_objects, posted_fields
WITH members AS (
    SELECT request_id, list(DISTINCT u.id ORDER BY u.id) AS member_ids
    FROM posted_fields f, json_each(f.value) AS entry, app_users u
    WHERE f.name = 'users' AND f.type = 'ARRAY'
        AND json_type(entry.value, '$.id') IN ('BIGINT', 'UBIGINT') AND u.id::VARCHAR = (entry.value ->> '$.id')
    GROUP BY request_id
),
texts AS (
    SELECT request_id, max(as_text) FILTER (f.name = 'name') AS name,
        max(as_text) FILTER (f.name = 'description') AS description
    FROM posted_objects JOIN posted_fields f USING (request_id)
    WHERE path = '/groups'
    GROUP BY request_id
)
SELECT request_id, name, description, coalesce(member_ids, []) AS member_ids
FROM texts LEFT JOIN members USING (request_id)
WHERE name IS NOT NULL
