SELECT pick_id, business_id, week, chart_date AS date, week_label, checkin_count,
    CAST(sum(checkin_count) OVER (
        PARTITION BY pick_id ORDER BY week, business_id ROWS UNBOUNDED PRECEDING
    ) AS BIGINT) AS checkin_count_trend,
    average_stars
FROM facts JOIN dashboard_picks USING (name) JOIN chart_axis USING (week)
WHERE list_contains(items, category) AND category <> ''
