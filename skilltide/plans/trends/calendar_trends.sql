SELECT ingest_week, skill, job_count,
    lag(job_count) OVER (PARTITION BY skill ORDER BY ingest_week) AS prev_week_count,
    job_count - coalesce(prev_week_count, 0) AS delta,
    CASE WHEN prev_week_count IS NULL THEN 'new' WHEN delta > 0 THEN 'up' WHEN delta < 0 THEN 'down' ELSE 'flat' END AS status
FROM calendar JOIN (SELECT skill, min(ingest_week) AS first_week FROM counts GROUP BY skill) USING (skill)
WHERE ingest_week BETWEEN first_week AND (SELECT max(ingest_week) FROM counts)
