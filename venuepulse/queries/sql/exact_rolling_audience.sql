WITH written AS (
    SELECT state, week_start, user_id
    FROM dated_events LEFT JOIN least_values USING (business_id) WHERE user_id IS NOT NULL
),
weeks AS (SELECT state, week_start, count(*) AS event_count FROM written GROUP BY ALL)
SELECT weeks.*, count(DISTINCT user_id) AS audience
FROM weeks JOIN written
    ON weeks.state IS NOT DISTINCT FROM written.state AND weeks.week_start - written.week_start BETWEEN 0 AND 84
GROUP BY ALL
