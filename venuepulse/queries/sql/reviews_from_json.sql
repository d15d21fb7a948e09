SELECT
    object ->> 'review_id' AS review_id,
    object ->> 'user_id' AS user_id,
    object ->> 'business_id' AS business_id,
    try_cast(object ->> 'stars' AS DOUBLE) AS stars,
    try_cast(object ->> 'useful' AS BIGINT) AS useful,
    try_cast(object ->> 'funny' AS BIGINT) AS funny,
    try_cast(object ->> 'cool' AS BIGINT) AS cool,
    object ->> 'text' AS text,
    object ->> 'date' AS date,
    CASE WHEN object IS NULL THEN line END AS corrupt_line
FROM records WHERE dataset = 'review'
