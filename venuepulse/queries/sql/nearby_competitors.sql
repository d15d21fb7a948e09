WITH places AS (
    SELECT business_id, radians(latitude) AS north, radians(longitude) AS east FROM businesses
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY latitude, longitude) = 1
),
sorted AS (SELECT * FROM places JOIN named_categories USING (business_id)),
rivals AS (
    SELECT DISTINCT one.business_id, other.business_id AS other_id, 2 * 6371000 * asin(sqrt(least(1,
        pow(sin((other.north - one.north) / 2), 2)
        + cos(one.north) * cos(other.north) * pow(sin((other.east - one.east) / 2), 2)
    ))) AS metres
    FROM sorted AS one JOIN sorted AS other USING (category)
    WHERE one.business_id <> other.business_id AND metres <= 1000
)
SELECT business_id, count(other_id) AS competitor_count,
    first(other_id ORDER BY metres, other_id) AS nearest_id, min(metres) AS nearest_metres
FROM places LEFT JOIN rivals USING (business_id) GROUP BY business_id
