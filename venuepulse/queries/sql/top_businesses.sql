WITH totals AS (
    SELECT business_id, count(day) FILTER (kind = 'checkin') AS checkin_count, avg(stars) AS average_stars
    FROM events GROUP BY ALL HAVING checkin_count > 0
)
SELECT state, category,
    CAST(row_number() OVER (PARTITION BY state, category ORDER BY checkin_count DESC, business_id) AS INT) AS rank,
    business_id, checkin_count, average_stars
FROM totals JOIN least_values USING (business_id) JOIN named_categories USING (business_id)
QUALIFY rank <= 10
