SELECT row_number() OVER (
    ORDER BY business_id NULLS FIRST, week NULLS FIRST, average_stars DESC, checkin_count DESC
) AS position, *
FROM series
