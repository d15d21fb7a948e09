SELECT business_id, week, coalesce(checkin_count, 0) AS checkin_count, coalesce(rating, 0.0) AS average_stars
FROM aligned
