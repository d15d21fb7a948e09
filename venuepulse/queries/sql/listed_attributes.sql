SELECT business_id, name, state, array_to_string(items, '|') AS categories FROM listings
