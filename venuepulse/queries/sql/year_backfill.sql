SELECT business_id, week, week // 100 AS year, count(*) AS review_count, round(avg(stars), 1) AS average_stars
FROM dated_events
WHERE kind = 'review' AND (landed_at < TIMESTAMP '2022-01-01' OR week // 100 IN (2021, 2022))
GROUP BY ALL
