SELECT line_id, dataset, object IS NULL AS corrupt, object ->> id_field AS record_id,
    CAST(len(string_split(object ->> list_field, ',')) AS INT) AS item_count
FROM records JOIN (VALUES
    ('business', 'business_id', 'categories'),
    ('checkin', 'business_id', 'date'),
    ('review', 'review_id', NULL),
    ('tip', 'user_id', NULL),
    ('user', 'user_id', 'friends')
) AS datasets(dataset, id_field, list_field) USING (dataset)
