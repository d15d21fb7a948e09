WITH baselines AS (
    SELECT business_id, this.week_start, this.checkin_count,
        coalesce(sum(past.checkin_count) FILTER (past.week_start >= this.week_start - 84), 0) AS total,
        coalesce(sum(past.checkin_count * past.checkin_count) FILTER (past.week_start >= this.week_start - 84), 0)
            AS squares
    FROM active_weeks AS this JOIN active_weeks AS past USING (business_id)
    WHERE this.checkin_count >= 5 AND past.checkin_count > 0 AND past.week_start < this.week_start
    GROUP BY ALL
    HAVING min(past.week_start) <= this.week_start - 84
)
SELECT business_id, week_start, checkin_count,
    total / 12 AS baseline_mean, sqrt(12 * squares - total * total) / 12 AS baseline_sd
FROM baselines
WHERE 12 * checkin_count - total > sqrt(9 * (12 * squares - total * total))
