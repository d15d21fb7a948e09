SELECT business_id, delivered, published, published - delivered AS difference
FROM (
    SELECT business_id, count(day) AS delivered,
        count(day) FILTER (landed_at < TIMESTAMP '2022-10-01')
            * greatest((SELECT count(*) FROM listings WHERE listings.business_id = events.business_id), 1) AS published
    FROM events WHERE kind = 'checkin' GROUP BY business_id
)
WHERE difference <> 0
