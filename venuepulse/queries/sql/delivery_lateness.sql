SELECT *,
    sum(event_count) OVER (PARTITION BY table_name, is_history ORDER BY weeks_late)
        / sum(event_count) OVER (PARTITION BY table_name, is_history) AS share_landed
FROM (
    SELECT table_name, is_history, weeks_late, count(*) AS event_count
    FROM (
        SELECT kind || 's' AS table_name,
            week_start < date_trunc('week', min(landed_at) OVER (PARTITION BY kind)) AS is_history,
            CAST(floor((CAST(landed_at AS DATE) - week_start) / 7) AS INT) AS weeks_late
        FROM events WHERE day IS NOT NULL
    )
    GROUP BY ALL
)
