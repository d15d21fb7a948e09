SELECT business_id, week, checkin_count, rating AS average_stars FROM aligned
