SELECT name, category, week, count(*) AS checkin_count, count(DISTINCT business_id) AS branch_count,
    CAST(sum(count(*)) OVER (PARTITION BY name, category ORDER BY week) AS BIGINT) AS checkin_count_trend
FROM dated_events JOIN listing_items USING (business_id)
WHERE kind = 'checkin' AND name IS NOT NULL AND category <> ''
GROUP BY name, category, week
