SELECT review_id, user_id, business_id, stars, compliment_count, text, date
FROM (SELECT * FROM reviews UNION ALL BY NAME SELECT * FROM tips)
