WITH places(name_key, address_key, postal_key, business_id) AS (
    SELECT DISTINCT
        trim(regexp_replace(lower(COLUMNS(['name', 'address', 'postal_code'])), '[\s\v]+', ' ', 'g'), ' '),
        business_id
    FROM businesses
)
SELECT *, min(business_id) OVER place AS canonical_id, count(*) OVER place AS listing_count
FROM places WHERE name_key <> '' AND address_key <> '' AND postal_key <> ''
WINDOW place AS (PARTITION BY name_key, address_key, postal_key)
QUALIFY listing_count >= 2
