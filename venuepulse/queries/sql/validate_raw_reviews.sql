SELECT line_id, object ->> 'review_id' AS review_id,
    CASE
        WHEN object IS NULL THEN 'malformed'
        WHEN coalesce(object ->> 'business_id', '') = '' THEN 'no_business'
        WHEN (day >= DATE '0001-01-01') IS NOT TRUE THEN 'bad_date'
        WHEN (stars BETWEEN 1 AND 5) IS NOT TRUE THEN 'bad_stars'
        ELSE 'ok'
    END AS verdict
FROM (
    SELECT *,
        try_cast(regexp_extract(object ->> 'date', '^[\s\v]*(\d{4}-\d\d-\d\d)', 1) AS DATE) AS day,
        try_cast(CAST(object -> 'stars' AS VARCHAR) AS DOUBLE) AS stars
    FROM records WHERE dataset = 'review'
)
