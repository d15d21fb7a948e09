WITH RECURSIVE reached(user_id, hops, nearest_elite_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id
    FROM (SELECT user_id, unnest(string_split(elite, ',')) AS item FROM user_profiles)
    WHERE regexp_full_match(item, '[\s\v]*\d{4}[\s\v]*')
    UNION ALL
    SELECT friend_id, min(hops) + 1, min(nearest_elite_id)
    FROM reached JOIN friends USING (user_id)
    WHERE friend_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY friend_id
)
SELECT * FROM users LEFT JOIN reached USING (user_id)
