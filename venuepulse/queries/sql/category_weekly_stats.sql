SELECT category, week_start,
    count(*) FILTER (kind = 'checkin') AS checkin_count,
    count(*) FILTER (kind = 'review') AS review_count,
    avg(stars) AS average_stars,
    count(DISTINCT business_id) AS active_businesses
FROM dated_events JOIN named_categories USING (business_id) WHERE kind <> 'tip' GROUP BY ALL
