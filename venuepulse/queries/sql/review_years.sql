SELECT review_id, day, CAST(year(day) AS INT) AS year FROM events WHERE kind = 'review'
