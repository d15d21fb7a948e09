SELECT business_id, week, rating AS average_stars,
    coalesce(last_value(rating IGNORE NULLS) OVER (
        PARTITION BY business_id ORDER BY week NULLS FIRST, rating NULLS FIRST ROWS UNBOUNDED PRECEDING
    ), 0.0) AS carried_stars
FROM aligned
