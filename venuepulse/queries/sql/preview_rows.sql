SELECT * FROM series
ORDER BY business_id NULLS FIRST, week NULLS FIRST, average_stars DESC, checkin_count DESC
LIMIT 20
