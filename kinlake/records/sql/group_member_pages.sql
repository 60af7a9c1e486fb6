-- uses: member_profiles
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY groups_id ORDER BY users_id) AS place FROM member_profiles)
SELECT groups_id AS group_id, (place - 1) // 10000 AS page, list(profile ORDER BY users_id) AS members
FROM numbered
GROUP BY ALL
