SELECT category, CAST(year(day) AS INT) AS year, count(*) AS review_count, count(DISTINCT user_id) AS audience
FROM dated_events JOIN named_categories USING (business_id)
WHERE kind = 'review' AND user_id IS NOT NULL GROUP BY ALL
