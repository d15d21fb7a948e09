WITH review_days AS (
    SELECT business_id, day AS review_day, count(*) AS review_count, avg(stars) AS average_stars
    FROM dated_events WHERE kind = 'review' GROUP BY ALL
),
visit_days AS (SELECT business_id, day, count(*) AS visits FROM dated_events WHERE kind = 'checkin' GROUP BY ALL)
SELECT review_days.*,
    CAST(coalesce(sum(visits) FILTER (review_day - day BETWEEN 1 AND 28), 0) AS BIGINT) AS checkins_before,
    CAST(coalesce(sum(visits) FILTER (day - review_day BETWEEN 1 AND 28), 0) AS BIGINT) AS checkins_after
FROM review_days LEFT JOIN visit_days USING (business_id)
GROUP BY ALL
