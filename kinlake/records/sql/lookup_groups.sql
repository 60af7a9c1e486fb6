-- uses: group_member_pages, id_requests
SELECT id, name, description, coalesce(page, 0) AS page, coalesce(members, []) AS members
FROM app_groups LEFT JOIN group_member_pages ON group_id = id
WHERE id IN (SELECT id FROM id_requests WHERE method = 'GET' AND collection = 'groups')
