SELECT business_id, rating_count, average_stars, if(abs(slope) < 1e-9, 0, slope) AS stars_per_year
FROM (
    SELECT business_id, count(*) AS rating_count, avg(stars) AS average_stars,
        regr_slope(stars, day - DATE '2020-01-01') * 365.25 AS slope
    FROM dated_events WHERE stars IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT day) >= 2
)
