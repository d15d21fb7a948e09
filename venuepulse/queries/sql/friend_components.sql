WITH RECURSIVE reached(user_id, origin) AS (
    SELECT user_id, user_id FROM users WHERE user_id NOT IN (SELECT user_id FROM friends WHERE friend_id < user_id)
    UNION
    SELECT friend_id, origin FROM reached JOIN friends USING (user_id) WHERE origin < friend_id
)
SELECT user_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY user_id
