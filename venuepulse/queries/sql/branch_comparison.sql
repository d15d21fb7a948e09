WITH branches AS (
    SELECT name, business_id, count(*) FILTER (kind = 'checkin') AS checkin_count,
        count(stars) AS ratings, coalesce(sum(stars), 0) AS total
    FROM least_values LEFT JOIN dated_events USING (business_id) WHERE name IS NOT NULL GROUP BY ALL
)
SELECT name, business_id, count(*) OVER same_name AS branch_count, checkin_count,
    checkin_count / nullif(sum(checkin_count) OVER same_name, 0) AS checkin_share,
    total / nullif(ratings, 0) AS average_stars,
    (sum(total) OVER same_name - total) / nullif(sum(ratings) OVER same_name - ratings, 0) AS other_branches_stars
FROM branches
WINDOW same_name AS (PARTITION BY name)
QUALIFY branch_count > 1
