SELECT *,
    checkin_count / sum(checkin_count) OVER (PARTITION BY business_id) AS share,
    row_number() OVER (PARTITION BY business_id ORDER BY checkin_count DESC, weekday, hour) = 1 AS is_peak
FROM (
    SELECT business_id, CAST(isodow(time) AS INT) AS weekday, CAST(hour(time) AS INT) AS hour,
        count(*) AS checkin_count
    FROM events WHERE kind = 'checkin' AND time IS NOT NULL GROUP BY ALL
)
