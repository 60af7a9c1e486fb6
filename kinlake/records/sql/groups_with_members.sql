-- uses: member_profiles
SELECT id, name, description, count(users_id) AS member_count,
    coalesce(list(profile ORDER BY users_id) FILTER (users_id IS NOT NULL), []) AS members
FROM app_groups LEFT JOIN member_profiles ON groups_id = id
GROUP BY ALL
