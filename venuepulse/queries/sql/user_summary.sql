WITH links AS (
    SELECT forth.user_id, count(*) AS friend_count, count(back.user_id) AS mutual_count
    FROM listed_friends AS forth
    LEFT JOIN listed_friends AS back ON back.user_id = forth.friend_id AND back.friend_id = forth.user_id
    GROUP BY ALL
),
written AS (
    SELECT user_id, count(review_id) AS review_count, count(*) - count(review_id) AS tip_count,
        count(DISTINCT business_id) AS business_count, CAST(sum(useful) AS BIGINT) AS useful_votes,
        avg(stars) AS average_stars
    FROM (SELECT * FROM reviews UNION ALL BY NAME SELECT * FROM tips) GROUP BY ALL
)
SELECT user_id, coalesce(COLUMNS('_(count|votes)$'), 0), average_stars
FROM users LEFT JOIN links USING (user_id) LEFT JOIN written USING (user_id)
