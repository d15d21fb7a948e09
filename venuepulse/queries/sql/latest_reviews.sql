SELECT review_id, user_id, business_id, stars, date, text, landed_at,
    count(*) OVER (PARTITION BY review_id) AS delivery_count,
    min(landed_at) OVER (PARTITION BY review_id) AS first_landed_at
FROM reviews
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY landed_at DESC, stars DESC, business_id DESC, user_id DESC, date DESC, text DESC
) = 1
