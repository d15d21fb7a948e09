WITH RECURSIVE degrees AS (
    SELECT user_id, count(friend_id) AS degree FROM users LEFT JOIN listed_friends USING (user_id) GROUP BY user_id
),
scores(iteration, user_id, degree, score) AS (
    SELECT 0, user_id, degree, CAST(1 AS DOUBLE) FROM degrees
    UNION ALL
    SELECT iteration + 1, user_id, degree, 0.15 + 0.85 * (coalesce(received, 0) + avg(if(degree = 0, score, 0)) OVER ())
    FROM scores LEFT JOIN (
        SELECT friend_id AS user_id, sum(score / degree) AS received
        FROM scores JOIN listed_friends USING (user_id) GROUP BY friend_id
    ) USING (user_id)
    WHERE iteration < 20
)
SELECT user_id, score FROM scores WHERE iteration = 20
