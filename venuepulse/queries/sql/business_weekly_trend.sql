SELECT * EXCLUDE (items),
    CAST(sum(checkin_count) OVER (
        ORDER BY week NULLS FIRST, business_id, state NULLS FIRST, categories ROWS UNBOUNDED PRECEDING
    ) AS BIGINT) AS checkin_count_trend
FROM facts WHERE name = 'Quillo''s Coffee' AND list_contains(items, 'Cafes')
