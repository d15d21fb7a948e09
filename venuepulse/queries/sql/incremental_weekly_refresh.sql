WITH builds AS (
    SELECT 'final' AS build, * FROM dated_events
    UNION ALL SELECT 'first', * FROM dated_events WHERE landed_at < TIMESTAMP '2022-07-01'
),
carried AS (
    SELECT build, business_id, week, count(*) FILTER (kind = 'checkin') AS checkin_count,
        coalesce(last_value(round(avg(stars), 1) IGNORE NULLS) OVER (
            PARTITION BY build, business_id ORDER BY week
        ), 0.0) AS average_stars
    FROM builds WHERE kind <> 'tip' GROUP BY build, business_id, week
)
SELECT business_id, week, new.checkin_count, new.average_stars,
    CASE
        WHEN old.build IS NULL THEN 'inserted'
        WHEN old.checkin_count <> new.checkin_count OR old.average_stars <> new.average_stars THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM (SELECT * FROM carried WHERE build = 'final') AS new
LEFT JOIN (SELECT * FROM carried WHERE build = 'first') AS old USING (business_id, week)
