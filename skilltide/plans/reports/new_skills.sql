SELECT skill, ingest_week, job_count, (row_number() OVER (PARTITION BY ingest_week ORDER BY job_count DESC, skill))::INT AS rank
FROM dated_changes
WHERE prev_week_count IS NULL
