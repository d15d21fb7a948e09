WITH own AS (
    SELECT business_id, attribute, min(nullif(nullif(trim(raw, ' '''), ''), 'None')) AS value
    FROM (
        SELECT business_id, unnest(['price_range', 'wifi', 'takes_cards', 'outdoor_seating']) AS attribute,
            unnest([attributes.price_range, attributes.wifi, attributes.takes_cards, attributes.outdoor_seating]) AS raw
        FROM businesses
    ) GROUP BY ALL
),
rated AS (SELECT business_id, count(stars) AS n, sum(stars) AS total FROM reviews GROUP BY ALL)
SELECT category, attribute, value, count(*) AS business_count, count(*) / sum(count(*)) OVER whole AS share,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS rating_count, sum(total) / sum(n) AS average_stars,
    sum(sum(total)) OVER whole / sum(sum(n)) OVER whole AS category_stars
FROM named_categories JOIN own USING (business_id) LEFT JOIN rated USING (business_id)
GROUP BY category, attribute, value
WINDOW whole AS (PARTITION BY category, attribute)
