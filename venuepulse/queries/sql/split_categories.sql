SELECT business_id, array_to_string(items, '|') AS categories, CAST(len(items) AS INT) AS item_count FROM listings
