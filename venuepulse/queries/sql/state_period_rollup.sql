SELECT CASE grouping(state, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'state' ELSE 'all' END
        AS level,
    state, year, month,
    count(*) FILTER (kind = 'checkin') AS checkin_count,
    count(*) FILTER (kind = 'review') AS review_count,
    count(*) FILTER (kind = 'tip') AS tip_count,
    avg(stars) AS average_stars,
    count(DISTINCT business_id) AS active_businesses
FROM (SELECT *, CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month FROM dated_events)
LEFT JOIN least_values USING (business_id)
GROUP BY ROLLUP (state, year, month)
