WITH RECURSIVE voters AS (SELECT * FROM friends UNION ALL SELECT user_id, user_id FROM users),
adopted(iteration, user_id, label) AS (
    SELECT 0, user_id, user_id FROM users
    UNION ALL
    SELECT iteration + 1, friend_id, label
    FROM adopted JOIN voters USING (user_id)
    WHERE iteration < 10
    GROUP BY iteration, friend_id, label
    QUALIFY row_number() OVER (PARTITION BY friend_id ORDER BY count(*) DESC, label) = 1
)
SELECT user_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM adopted WHERE iteration = 10
