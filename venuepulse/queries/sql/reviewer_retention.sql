WITH months AS (
    SELECT user_id, CAST(date_trunc('month', day) AS DATE) AS month,
        min(month) OVER (PARTITION BY user_id) AS cohort_month
    FROM events WHERE user_id IS NOT NULL AND day IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM months GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since,
    count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM months JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
