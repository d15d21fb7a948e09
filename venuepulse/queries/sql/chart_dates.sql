SELECT week_counts.*, chart_date AS date FROM week_counts LEFT JOIN chart_axis USING (week)
