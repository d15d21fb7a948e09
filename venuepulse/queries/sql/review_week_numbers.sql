SELECT review_id, day, CAST(weekofyear(day) AS INT) AS week_of_year FROM events WHERE kind = 'review'
