SELECT DISTINCT category FROM listing_items
