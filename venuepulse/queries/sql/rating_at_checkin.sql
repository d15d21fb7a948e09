WITH visits AS (
    SELECT business_id, time AS checkin_time, count(*) AS checkin_count
    FROM events WHERE kind = 'checkin' AND time IS NOT NULL GROUP BY ALL
),
standings AS (
    SELECT DISTINCT business_id, time, count(*) OVER so_far AS rating_count, avg(stars) OVER so_far AS average_stars
    FROM events WHERE stars IS NOT NULL AND time IS NOT NULL
    WINDOW so_far AS (PARTITION BY business_id ORDER BY time)
)
SELECT visits.*, coalesce(rating_count, 0) AS rating_count, average_stars, time AS last_review_time
FROM visits ASOF LEFT JOIN standings ON visits.business_id = standings.business_id AND checkin_time > time
