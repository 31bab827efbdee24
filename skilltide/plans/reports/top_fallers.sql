SELECT ingest_week, (row_number() OVER (PARTITION BY ingest_week ORDER BY delta, skill))::INT AS rank, skill, job_count, prev_week_count, delta
FROM dated_changes
WHERE delta < 0
QUALIFY rank <= 5
