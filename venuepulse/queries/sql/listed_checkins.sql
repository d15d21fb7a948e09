SELECT week_counts.*, name, state, array_to_string(items, '|') AS categories
FROM week_counts LEFT JOIN listings USING (business_id)
