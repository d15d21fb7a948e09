SELECT business_id, week, avg(stars) AS mean_stars FROM events WHERE kind = 'review' GROUP BY ALL
