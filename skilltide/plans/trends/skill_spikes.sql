SELECT ingest_week, skill, job_count,
    avg(job_count) OVER earlier AS baseline,
    (job_count - baseline) / greatest(stddev_samp(job_count) OVER earlier, 1) AS z_score
FROM calendar
WINDOW earlier AS (PARTITION BY skill ORDER BY ingest_week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 8 AND abs(z_score) >= 3 - 1e-12
