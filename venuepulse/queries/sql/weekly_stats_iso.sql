WITH counts AS (
    SELECT business_id, iso_week, week_start, count(day) AS checkin_count
    FROM events WHERE kind = 'checkin' GROUP BY ALL
),
ratings AS (
    SELECT business_id, iso_week, week_start, round(avg(stars), 1) AS rating
    FROM events WHERE kind = 'review' GROUP BY ALL
),
carried AS (
    SELECT business_id, iso_week AS week, week_start + 6 AS week_end,
        coalesce(checkin_count, 0) AS checkin_count,
        coalesce(last_value(rating IGNORE NULLS) OVER (
            PARTITION BY business_id ORDER BY iso_week NULLS FIRST, rating NULLS FIRST ROWS UNBOUNDED PRECEDING
        ), 0.0) AS average_stars
    FROM counts FULL JOIN ratings USING (business_id, iso_week, week_start)
)
SELECT carried.*, name, state FROM carried LEFT JOIN businesses USING (business_id)
