WITH erased AS (SELECT user_id FROM user_profiles WHERE coalesce(name, '') = ''),
ratings_left AS (
    SELECT business_id, week, round(avg(stars), 1) AS rating
    FROM events ANTI JOIN erased USING (user_id) WHERE kind = 'review' GROUP BY ALL
),
series_left AS (
    SELECT business_id, week, coalesce(checkin_count, 0) AS checkin_count,
        coalesce(last_value(rating IGNORE NULLS) OVER (
            PARTITION BY business_id ORDER BY week NULLS FIRST, rating NULLS FIRST ROWS UNBOUNDED PRECEDING
        ), 0.0) AS average_stars
    FROM week_counts FULL JOIN ratings_left USING (business_id, week)
),
profiles_left AS (
    SELECT user_id, string_split_regex(trim(friends, ' '), '[\s\v]*,[\s\v]*') AS items,
        (SELECT coalesce(list(user_id), []) FROM erased) AS erased_ids
    FROM user_profiles ANTI JOIN erased USING (user_id)
)
SELECT 'user' AS table_name, user_id,
    CASE WHEN items IS NOT NULL THEN
        coalesce(array_to_string([item FOR item IN items IF NOT list_contains(erased_ids, item)], '|'), '')
    END AS friends
FROM profiles_left
UNION ALL BY NAME
SELECT 'review' AS table_name, review_id, user_id, business_id FROM reviews ANTI JOIN erased USING (user_id)
UNION ALL BY NAME
SELECT 'tip' AS table_name, user_id, business_id FROM tips ANTI JOIN erased USING (user_id)
UNION ALL BY NAME
SELECT 'weekly_facts' AS table_name, series_left.* FROM series_left LEFT JOIN listings USING (business_id)
