SELECT DISTINCT user_id, business_id, date, text FROM tips
