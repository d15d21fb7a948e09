WITH spans AS (
    SELECT business_id, min(week_start) AS first_week, max(week_start) AS last_week
    FROM active_weeks WHERE checkin_count > 0 GROUP BY ALL
),
shifted AS (
    SELECT business_id, round(star_total / rating_count, 1) AS rating, CAST(lag AS INT) AS lag_weeks,
        week_start + 7 * CAST(lag AS INT) AS week_start
    FROM active_weeks, range(-8, 9) AS lags(lag) WHERE rating_count > 0
)
SELECT business_id, lag_weeks, count(*) AS pair_count,
    CASE WHEN count(DISTINCT rating) > 1 AND count(DISTINCT coalesce(checkin_count, 0)) > 1
        THEN corr(rating, coalesce(checkin_count, 0)) END AS correlation
FROM shifted JOIN spans USING (business_id) LEFT JOIN active_weeks USING (business_id, week_start)
WHERE week_start BETWEEN first_week AND last_week
GROUP BY ALL HAVING count(*) >= 3
