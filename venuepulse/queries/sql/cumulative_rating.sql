SELECT business_id, this.week_start,
    count(*) AS rating_count,
    avg(stars) AS lifetime_stars,
    weighted_avg(stars, pow(0.5, (this.week_start - review.week_start) / 7 / 52)) AS decayed_stars
FROM active_weeks AS this JOIN dated_events AS review USING (business_id)
WHERE this.rating_count > 0 AND stars IS NOT NULL AND review.week_start <= this.week_start
GROUP BY business_id, this.week_start
