SELECT business_id, count(*) AS checkin_total, min(day) AS first_day, max(day) AS last_day,
    count(DISTINCT week_start) AS active_weeks,
    first(week_start ORDER BY checkin_count DESC, week_start) AS best_week,
    max(checkin_count) AS best_week_count
FROM dated_events JOIN active_weeks USING (business_id, week_start)
WHERE kind = 'checkin' GROUP BY business_id
