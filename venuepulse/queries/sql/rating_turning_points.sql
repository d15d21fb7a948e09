WITH splits AS (
    SELECT business_id, split.week_start,
        count(*) FILTER (review.day < split.week_start) AS ratings_before,
        count(*) FILTER (review.day >= split.week_start) AS ratings_after,
        avg(stars) FILTER (review.day < split.week_start) AS stars_before,
        avg(stars) FILTER (review.day >= split.week_start) AS stars_after
    FROM active_weeks AS split JOIN dated_events AS review USING (business_id)
    WHERE split.rating_count > 0 AND stars IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    abs(stars_after - stars_before) * sqrt(ratings_before * ratings_after / (ratings_before + ratings_after))
        AS evidence
FROM splits WHERE ratings_before >= 5 AND ratings_after >= 5
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY evidence DESC, week_start) = 1
