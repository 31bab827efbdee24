WITH erased AS (
    SELECT id FROM landed WHERE lower(trim(company, ' ')) = 'quorvanta talent bureau' AND id IS NOT NULL
),
weekly AS (
    SELECT ingest_week, skill, count(*) FILTER (NOT is_erased) AS job_count, count(*) FILTER (is_erased) AS n_erased
    FROM (SELECT *, id IN (FROM erased) AS is_erased FROM mentions)
    GROUP BY ALL
    HAVING job_count > 0
)
SELECT ingest_week, skill, job_count, prev_week_count,
    job_count - coalesce(prev_week_count, 0) AS delta,
    CASE WHEN prev_week_count IS NULL THEN 'new' WHEN delta > 0 THEN 'up' WHEN delta < 0 THEN 'down' ELSE 'flat' END AS status,
    n_erased
FROM (SELECT *, lag(job_count) OVER (PARTITION BY skill ORDER BY ingest_week NULLS FIRST) AS prev_week_count FROM weekly)
