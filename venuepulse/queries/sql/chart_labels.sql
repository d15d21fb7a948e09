SELECT week_counts.*, chart_date AS date, week_label FROM week_counts LEFT JOIN chart_axis USING (week)
