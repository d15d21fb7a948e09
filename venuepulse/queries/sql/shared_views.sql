-- Views that every statement in this folder can use. They favour plainness over speed.
WITH visit_items AS (
    SELECT business_id, landed_at, unnest(string_split_regex(trim(date, ' '), '[\s\v]*,[\s\v]*')) AS date
    FROM checkins
),
events AS (
    SELECT *,
        try_cast(regexp_extract(date, '^[\s\v]*(\d{4}-\d\d-\d\d)', 1) AS DATE) AS any_day,
        CASE WHEN any_day >= DATE '0001-01-01' THEN any_day END AS day,
        day + try_cast(
            regexp_extract(date, '^[\s\v]*.{10}[ T](([01]\d|2[0-3]):[0-5]\d:[0-5]\d)[\s\v]*$', 1) AS TIME
        ) AS time,
        CAST(year(day) * 100 + weekofyear(day) AS INT) AS week,
        CAST(isoyear(day) * 100 + weekofyear(day) AS INT) AS iso_week,
        CAST(date_trunc('week', day) AS DATE) AS week_start
    FROM (
        SELECT 'checkin' AS kind, * FROM visit_items
        UNION ALL BY NAME
        SELECT 'review' AS kind, business_id, user_id, review_id, stars, date, landed_at FROM reviews
        UNION ALL BY NAME
        SELECT 'tip' AS kind, business_id, user_id, date, landed_at FROM tips
    )
),
dated_events AS (SELECT * FROM events WHERE day IS NOT NULL AND business_id IS NOT NULL),
active_weeks AS (
    SELECT business_id, week_start,
        count(*) FILTER (kind = 'checkin') AS checkin_count,
        count(*) FILTER (kind = 'review') AS review_count,
        count(stars) AS rating_count,
        sum(stars) AS star_total
    FROM dated_events WHERE kind <> 'tip' GROUP BY ALL
),
listings AS (
    SELECT business_id, name, state, string_split_regex(trim(categories, ' '), '[\s\v]*,[\s\v]*') AS items
    FROM businesses
),
listing_items AS (SELECT DISTINCT business_id, name, unnest(items) AS category FROM listings),
named_categories AS (SELECT DISTINCT business_id, category FROM listing_items WHERE category <> ''),
least_values AS (SELECT business_id, min(name) AS name, min(state) AS state FROM businesses GROUP BY ALL),
week_counts AS (
    SELECT business_id, week, count(week) AS checkin_count FROM events WHERE kind = 'checkin' GROUP BY ALL
),
week_ratings AS (
    SELECT business_id, week, round(avg(stars), 1) AS rating FROM events WHERE kind = 'review' GROUP BY ALL
),
aligned AS (SELECT * FROM week_counts FULL JOIN week_ratings USING (business_id, week)),
series AS (
    SELECT business_id, week, coalesce(checkin_count, 0) AS checkin_count,
        coalesce(last_value(rating IGNORE NULLS) OVER (
            PARTITION BY business_id ORDER BY week NULLS FIRST, rating NULLS FIRST ROWS UNBOUNDED PRECEDING
        ), 0.0) AS average_stars
    FROM aligned
),
facts AS (
    SELECT series.*, name, state, array_to_string(items, '|') AS categories, items
    FROM series LEFT JOIN listings USING (business_id)
),
bridge AS (SELECT DISTINCT business_id, name, unnest(items) AS category FROM facts),
outputs AS (
    SELECT 'weekly_facts' AS table_name, * EXCLUDE (items) FROM facts
    UNION ALL BY NAME
    SELECT DISTINCT 'categories' AS table_name, category FROM bridge
    UNION ALL BY NAME
    SELECT 'business_categories' AS table_name, * FROM bridge
),
chart_axis AS (
    SELECT week,
        make_date(week // 100, 1, 1) AS new_year,
        new_year + CAST((8 - isodow(new_year)) % 7 + 7 * (week % 100) - 1 AS INT) AS chart_date,
        year(chart_date) || strftime(chart_date, '-%U') AS week_label
    FROM (SELECT DISTINCT week FROM events)
),
records AS (
    SELECT line_id, dataset, line,
        CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN CAST(line AS JSON) END AS object
    FROM raw_lines WHERE regexp_matches(line, '[^\s\v]')
),
users AS (SELECT DISTINCT user_id FROM user_profiles),
listed_friends AS (
    SELECT DISTINCT user_id, trim(item, E' \t\n\f\r' || chr(11)) AS friend_id
    FROM (SELECT user_id, unnest(string_split(friends, ',')) AS item FROM user_profiles)
    WHERE friend_id <> user_id AND friend_id IN (SELECT user_id FROM users)
),
friends AS (SELECT user_id, friend_id FROM listed_friends UNION SELECT friend_id, user_id FROM listed_friends)
