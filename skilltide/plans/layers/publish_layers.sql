WITH published AS (
    SELECT *, count(*) OVER (PARTITION BY run) AS n_postings
    FROM (
        SELECT * FROM copies, (VALUES (1), (2)) AS runs(run)
        WHERE id IS NOT NULL AND (run = 2 OR landed_at < TIMESTAMP '2026-06-01')
        QUALIFY row_number() OVER (PARTITION BY run, id ORDER BY fetched_at DESC, record_id DESC) = 1
    )
),
weekly AS (
    SELECT run, n_postings, ingest_week, term AS skill, count(*) AS job_count
    FROM published JOIN known_skills ON contains(text, term)
    GROUP BY ALL
)
SELECT run, ingest_week, skill, job_count, prev_week_count,
    job_count - coalesce(prev_week_count, 0) AS delta,
    CASE WHEN prev_week_count IS NULL THEN 'new' WHEN delta > 0 THEN 'up' WHEN delta < 0 THEN 'down' ELSE 'flat' END AS status,
    n_postings AS bronze_rows, n_postings AS silver_rows
FROM (SELECT *, lag(job_count) OVER (PARTITION BY run, skill ORDER BY ingest_week NULLS FIRST) AS prev_week_count FROM weekly)
