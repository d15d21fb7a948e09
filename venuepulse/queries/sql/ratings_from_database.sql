SELECT business_id, week, rating AS average_stars FROM week_ratings
