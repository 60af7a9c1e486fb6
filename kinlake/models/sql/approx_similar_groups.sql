WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY groups_id) AS size
    FROM (SELECT DISTINCT * FROM groups_users_user WHERE groups_id IS NOT NULL AND users_id IS NOT NULL)
)
SELECT a.groups_id AS group_a, b.groups_id AS group_b, count(*) AS shared_members,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON b.users_id = a.users_id AND b.groups_id > a.groups_id
GROUP BY a.groups_id, b.groups_id, a.size, b.size
HAVING similarity >= 0.5
