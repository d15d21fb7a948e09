SELECT business_id, week, chart_date AS date, week_label, checkin_count,
    CAST(sum(checkin_count) OVER (ORDER BY week, business_id ROWS UNBOUNDED PRECEDING) AS BIGINT)
        AS checkin_count_trend,
    average_stars
FROM facts JOIN chart_axis USING (week)
WHERE name = 'Quillo''s Coffee' AND list_contains(items, 'Cafes')
