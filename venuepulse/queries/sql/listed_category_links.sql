SELECT * FROM listing_items
