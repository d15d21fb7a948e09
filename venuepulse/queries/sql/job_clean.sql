WITH lists AS (
    SELECT dataset, object, CASE dataset
        WHEN 'business' THEN object ->> 'categories'
        WHEN 'checkin' THEN object ->> 'date'
        WHEN 'user' THEN object ->> 'friends'
    END AS packed
    FROM records WHERE dataset IN ('business', 'checkin', 'review', 'tip', 'user')
),
fields AS (SELECT DISTINCT dataset, unnest(json_keys(object)) AS field FROM records)
SELECT dataset,
    count(*) AS record_count,
    count(*) - count(object) AS corrupt_count,
    CAST(coalesce(sum(len(string_split(packed, ','))), 0) AS BIGINT) AS item_count,
    (SELECT coalesce(string_agg(field, '|' ORDER BY field), '') FROM fields WHERE dataset = lists.dataset)
        AS field_names
FROM lists GROUP BY dataset
