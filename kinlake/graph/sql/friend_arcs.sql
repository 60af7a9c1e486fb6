-- Every friendship in both directions.
SELECT DISTINCT unnest([from_user_id, to_user_id]) AS src, unnest([to_user_id, from_user_id]) AS dst
FROM relationships
WHERE relationship_type = 'FRIEND' AND from_user_id <> to_user_id
