SELECT day, count(*) AS event_count, week, iso_week, chart_date, week_label, week_start + 6 AS iso_sunday
FROM events JOIN chart_axis USING (week) WHERE kind <> 'tip' GROUP BY ALL
