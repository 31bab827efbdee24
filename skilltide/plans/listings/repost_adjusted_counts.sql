WITH reposts AS (
    SELECT id FROM postings
    WHERE ingest_week IS NOT NULL AND company <> '' AND description <> ''
    QUALIFY row_number() OVER (PARTITION BY company, description ORDER BY ingest_week, id) > 1
)
SELECT ingest_week, skill, count(*) AS job_count,
    count(*) FILTER (id IN (SELECT id FROM reposts)) AS n_reposts, job_count - n_reposts AS adjusted_count
FROM mentions
WHERE ingest_week IS NOT NULL
GROUP BY ingest_week, skill
