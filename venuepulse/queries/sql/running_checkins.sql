SELECT name, business_id, week, checkin_count,
    CAST(sum(checkin_count) OVER (
        PARTITION BY name ORDER BY week NULLS FIRST, business_id NULLS FIRST ROWS UNBOUNDED PRECEDING
    ) AS BIGINT) AS checkin_count_trend
FROM facts
