WITH first_visits AS (
    SELECT user_id, business_id, min(day) AS day
    FROM dated_events WHERE kind = 'review' AND user_id IS NOT NULL GROUP BY ALL
),
friends_first AS (
    SELECT friend_id AS user_id, business_id, min(day) AS friend_day
    FROM first_visits JOIN friends USING (user_id) GROUP BY friend_id, business_id
)
SELECT business_id, count(*) AS reviewer_count, count(*) FILTER (friend_day < day) AS follower_count,
    follower_count / reviewer_count AS follower_share
FROM first_visits LEFT JOIN friends_first USING (user_id, business_id) GROUP BY business_id
