SELECT business_id,
    array_to_string(list_filter(items, lambda item, place: list_position(items, item) = place), '|') AS categories
FROM listings
