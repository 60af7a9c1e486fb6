-- uses: friend_arcs
WITH closed AS (
    SELECT a.src, count(*) AS pairs
    FROM friend_arcs a
    JOIN friend_arcs b ON b.src = a.src AND b.dst > a.dst
    JOIN friend_arcs c ON c.src = a.dst AND c.dst = b.dst
    GROUP BY a.src
)
SELECT src AS user_id, friends, coalesce(pairs, 0) AS triangles,
    if(friends > 1, 2 * triangles / (friends * (friends - 1)), 0) AS clustering
FROM (SELECT src, count(*) AS friends FROM friend_arcs GROUP BY src) LEFT JOIN closed USING (src)
