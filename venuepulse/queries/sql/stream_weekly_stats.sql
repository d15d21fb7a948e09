SELECT business_id, week, count(*) FILTER (kind = 'checkin') AS checkin_count,
    coalesce(last_value(round(avg(stars), 1) IGNORE NULLS) OVER (PARTITION BY business_id ORDER BY week), 0.0)
        AS average_stars
FROM dated_events WHERE kind <> 'tip' GROUP BY business_id, week
