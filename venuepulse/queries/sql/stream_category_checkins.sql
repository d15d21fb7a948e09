SELECT category, window_start, count(*) AS checkin_count
FROM (SELECT *, week_start - unnest([0, 7, 14, 21]) AS window_start FROM dated_events WHERE kind = 'checkin')
JOIN named_categories USING (business_id)
GROUP BY ALL
