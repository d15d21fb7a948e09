WITH states AS (
    SELECT *, to_json({'name': name, 'state': state, 'categories': categories, 'is_open': is_open}) AS listing
    FROM business_updates
    QUALIFY row_number() OVER (PARTITION BY business_id, changed_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY listing IS DISTINCT FROM lag(listing) OVER (PARTITION BY business_id ORDER BY changed_at)
),
versions AS (
    SELECT business_id, changed_at AS valid_from,
        lead(changed_at) OVER (PARTITION BY business_id ORDER BY changed_at) AS valid_to,
        name, state, categories, is_open
    FROM changes
)
SELECT versions.*,
    count(*) FILTER (kind = 'checkin' AND time >= valid_from AND coalesce(time < valid_to, true)) AS checkin_count
FROM versions LEFT JOIN events USING (business_id)
GROUP BY ALL
