SELECT business_id, name, state, categories, is_open, update_id
FROM (SELECT * FROM business_updates UNION ALL BY NAME SELECT * FROM businesses)
QUALIFY row_number() OVER (
    PARTITION BY business_id
    ORDER BY changed_at DESC, update_id DESC, name DESC, state DESC, categories DESC, is_open DESC
) = 1
