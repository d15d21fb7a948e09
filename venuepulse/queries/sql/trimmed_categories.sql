SELECT business_id, categories, trim(categories, ' ') AS trimmed FROM businesses
