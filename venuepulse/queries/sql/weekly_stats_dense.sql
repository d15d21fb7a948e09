WITH calendar AS (
    SELECT business_id, CAST(unnest(generate_series(first, last, INTERVAL 7 DAY)) AS DATE) AS week_start
    FROM (SELECT business_id, min(week_start) AS first, max(week_start) AS last FROM active_weeks GROUP BY ALL)
),
rated AS (SELECT * FROM active_weeks WHERE rating_count > 0)
SELECT calendar.*,
    coalesce(active_weeks.checkin_count, 0) AS checkin_count,
    coalesce(round(rated.star_total / rated.rating_count, 1), 0.0) AS average_stars,
    CAST((calendar.week_start - rated.week_start) // 7 AS INT) AS rating_age_weeks
FROM calendar
LEFT JOIN active_weeks USING (business_id, week_start)
ASOF LEFT JOIN rated ON calendar.business_id = rated.business_id AND calendar.week_start >= rated.week_start
