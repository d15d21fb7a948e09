SELECT business_id, date FROM visit_items
