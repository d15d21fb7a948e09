SELECT business_id, week, avg(stars) AS mean_stars, round(avg(stars), 1) AS average_stars
FROM events WHERE kind = 'review' GROUP BY ALL
