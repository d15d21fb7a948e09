SELECT category, count(*) AS value_count,
    quantile_disc(checkin_count, 0.5) AS p50,
    quantile_disc(checkin_count, 0.9) AS p90,
    quantile_disc(checkin_count, 0.99) AS p99
FROM active_weeks JOIN named_categories USING (business_id) WHERE checkin_count > 0 GROUP BY category
