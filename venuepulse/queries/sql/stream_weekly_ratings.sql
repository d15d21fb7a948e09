SELECT business_id, week_start,
    count(*) FILTER (landed_at < week_start + 14) AS on_time_count,
    count(*) FILTER (landed_at >= week_start + 14) AS late_count,
    round(avg(stars) FILTER (landed_at < week_start + 14), 1) AS average_stars
FROM dated_events WHERE kind = 'review' GROUP BY ALL
