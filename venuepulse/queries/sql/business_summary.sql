WITH ids AS (
    SELECT business_id FROM businesses UNION SELECT business_id FROM checkins
    UNION SELECT business_id FROM reviews UNION SELECT business_id FROM tips
)
SELECT business_id,
    business_id IN (SELECT business_id FROM businesses) AS listed,
    count(*) FILTER (kind = 'checkin') AS checkin_count,
    count(*) FILTER (kind = 'review') AS review_count,
    count(*) FILTER (kind = 'tip') AS tip_count,
    count(DISTINCT user_id) FILTER (kind = 'review') AS reviewer_count,
    avg(stars) AS average_stars, median(stars) AS median_stars,
    min(day) AS first_day, max(day) AS last_day
FROM ids LEFT JOIN dated_events USING (business_id)
WHERE business_id IS NOT NULL GROUP BY business_id
