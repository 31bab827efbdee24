SELECT ingest_week, skill_id, name, job_count,
    lag(job_count) OVER (PARTITION BY skill_id ORDER BY ingest_week) AS prev_week_count,
    job_count - coalesce(prev_week_count, 0) AS delta,
    CASE WHEN prev_week_count IS NULL THEN 'new' WHEN delta > 0 THEN 'up' WHEN delta < 0 THEN 'down' ELSE 'flat' END AS status
FROM (SELECT ingest_week, skill_id, count(*) AS job_count FROM catalog_mentions WHERE ingest_week IS NOT NULL GROUP BY ALL)
JOIN skill_catalog USING (skill_id)
