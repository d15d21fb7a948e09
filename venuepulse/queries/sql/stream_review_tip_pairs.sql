SELECT DISTINCT review.review_id, user_id, business_id, review.time AS review_time, tip.time AS tip_time
FROM events AS review JOIN events AS tip USING (user_id, business_id)
WHERE review.kind = 'review' AND tip.kind = 'tip' AND abs(date_diff('second', review.time, tip.time)) <= 168 * 3600
