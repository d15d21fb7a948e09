WITH gaps AS (
    SELECT *, (week_start - lag(week_start) OVER (PARTITION BY business_id ORDER BY week_start)) // 7 - 1 AS quiet
    FROM active_weeks
),
runs AS (
    SELECT *, count(*) FILTER (quiet > 0) OVER (PARTITION BY business_id ORDER BY week_start) AS run FROM gaps
)
SELECT business_id, min(week_start) AS first_week, max(week_start) AS last_week,
    CAST(count(*) AS INT) AS week_count,
    CAST(sum(checkin_count + review_count) AS BIGINT) AS event_count,
    CAST(first(quiet ORDER BY week_start) AS INT) AS quiet_weeks_before
FROM runs GROUP BY business_id, run
