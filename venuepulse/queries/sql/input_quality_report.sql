WITH mentions AS (
    SELECT 'checkins' AS table_name, business_id, NULL AS user_id FROM checkins
    UNION ALL SELECT 'reviews', business_id, user_id FROM reviews
    UNION ALL SELECT 'tips', business_id, user_id FROM tips
),
ids AS (
    SELECT 'businesses' AS table_name, business_id AS id FROM businesses
    UNION ALL SELECT 'reviews', review_id FROM reviews
    UNION ALL SELECT 'user_profiles', user_id FROM user_profiles
)
SELECT table_name, 'repeated_id' AS rule, count(*) AS checked, count(*) - count(DISTINCT id) AS failed
FROM ids GROUP BY table_name
UNION ALL
SELECT table_name, 'unknown_business', count(*), count(*) - count(least_values.business_id)
FROM mentions LEFT JOIN least_values USING (business_id) GROUP BY table_name
UNION ALL
SELECT table_name, 'unknown_user', count(*), count(*) - count(users.user_id)
FROM mentions LEFT JOIN users USING (user_id) WHERE table_name <> 'checkins' GROUP BY table_name
UNION ALL
SELECT 'reviews', 'bad_stars', count(*), count(*) - count(*) FILTER (stars BETWEEN 1 AND 5) FROM reviews
UNION ALL
SELECT kind || 's', 'bad_date', count(*), count(*) - count(day) FROM events GROUP BY kind
