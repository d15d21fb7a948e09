WITH triangles AS (
    SELECT user_id, count(*) AS found
    FROM friends AS one JOIN friends AS other USING (user_id)
    WHERE one.friend_id < other.friend_id
        AND (one.friend_id, other.friend_id) IN (SELECT (user_id, friend_id) FROM friends)
    GROUP BY user_id
)
SELECT user_id, count(friend_id) AS friend_count, coalesce(found, 0) AS triangle_count,
    if(friend_count < 2, 0, 2 * triangle_count / (friend_count * (friend_count - 1))) AS clustering
FROM users LEFT JOIN friends USING (user_id) LEFT JOIN triangles USING (user_id)
GROUP BY user_id, found
