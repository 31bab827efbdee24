SELECT *,
    lag(job_count) OVER (PARTITION BY seniority, work_mode, skill ORDER BY ingest_week) AS prev_week_count,
    job_count - coalesce(prev_week_count, 0) AS delta,
    CASE WHEN prev_week_count IS NULL THEN 'new' WHEN delta > 0 THEN 'up' WHEN delta < 0 THEN 'down' ELSE 'flat' END AS status
FROM (
    SELECT ingest_week, seniority, work_mode, skill, count(*) AS job_count
    FROM mentions JOIN labels_by_id USING (id)
    WHERE ingest_week IS NOT NULL
    GROUP BY ALL
)
