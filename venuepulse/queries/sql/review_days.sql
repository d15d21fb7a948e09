SELECT review_id, date, day FROM events WHERE kind = 'review'
