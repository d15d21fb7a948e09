WITH visits AS (
    SELECT business_id, time,
        time > lag(time) OVER (PARTITION BY business_id ORDER BY time) + INTERVAL 30 MINUTE AS starts_anew
    FROM events WHERE kind = 'checkin' AND time IS NOT NULL
)
SELECT business_id, min(time) AS first_time, max(time) AS last_time, count(*) AS checkin_count
FROM (SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY business_id ORDER BY time) AS spell FROM visits)
GROUP BY business_id, spell HAVING count(*) >= 2
