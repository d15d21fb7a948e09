SELECT business_id, count(*) AS review_count, avg(stars) AS average_stars
FROM (
    SELECT * FROM reviews
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY landed_at DESC, stars DESC, business_id DESC) = 1
)
WHERE business_id IS NOT NULL GROUP BY business_id
