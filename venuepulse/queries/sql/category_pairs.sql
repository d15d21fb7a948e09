WITH sized AS (SELECT *, count(*) OVER (PARTITION BY category) AS size FROM named_categories)
SELECT one.category, other.category AS other_category, count(*) AS both_count,
    count(*) / one.size AS confidence,
    count(*) / one.size / (other.size / (SELECT count(DISTINCT business_id) FROM named_categories)) AS lift
FROM sized AS one JOIN sized AS other USING (business_id)
WHERE one.category <> other.category
GROUP BY one.category, other.category, one.size, other.size
