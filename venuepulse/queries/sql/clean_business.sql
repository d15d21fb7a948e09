SELECT business_id, name, state, attributes.wifi AS wifi,
    CAST(len(items) AS INT) AS category_count, array_to_string(items, '|') AS categories
FROM (SELECT *, string_split_regex(trim(categories, ' '), '[\s\v]*,[\s\v]*') AS items FROM businesses)
