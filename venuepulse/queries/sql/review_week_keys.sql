SELECT review_id, day, week, iso_week FROM events WHERE kind = 'review'
