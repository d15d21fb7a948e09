WITH totals AS (
    SELECT business_id, this.week_start, this.checkin_count,
        sum(past.checkin_count) FILTER (this.week_start - past.week_start BETWEEN 0 AND 3 * 7) AS short,
        sum(past.checkin_count) FILTER (this.week_start - past.week_start BETWEEN 0 AND 12 * 7) AS long,
        sum(past.checkin_count) FILTER (this.week_start - past.week_start BETWEEN 52 * 7 AND 64 * 7) AS old
    FROM active_weeks AS this JOIN active_weeks AS past USING (business_id)
    WHERE this.checkin_count > 0 AND past.checkin_count > 0
    GROUP BY ALL
)
SELECT business_id, week_start, checkin_count,
    CAST(short AS BIGINT) AS last_4_weeks,
    CAST(long AS BIGINT) AS last_13_weeks,
    CAST(coalesce(old, 0) AS BIGINT) AS year_ago_13_weeks,
    (long - old) / old AS growth
FROM totals
