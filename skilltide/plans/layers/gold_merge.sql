WITH earlier_postings AS (
    SELECT * FROM copies
    WHERE id IS NOT NULL AND landed_at < TIMESTAMP '2026-06-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1
),
earlier AS (
    SELECT *, lag(job_count) OVER (PARTITION BY skill ORDER BY ingest_week NULLS FIRST) AS prev_week_count
    FROM (SELECT ingest_week, term AS skill, count(*) AS job_count FROM earlier_postings JOIN known_skills ON contains(text, term) GROUP BY ALL)
)
SELECT coalesce(gold.ingest_week, earlier.ingest_week) AS ingest_week, coalesce(gold.skill, earlier.skill) AS skill,
    gold.job_count, gold.prev_week_count, gold.delta, gold.status,
    CASE WHEN earlier.skill IS NULL THEN 'insert' WHEN gold.skill IS NULL THEN 'delete' ELSE 'update' END AS change
FROM gold FULL JOIN earlier ON gold.ingest_week IS NOT DISTINCT FROM earlier.ingest_week AND gold.skill = earlier.skill
WHERE gold.job_count IS DISTINCT FROM earlier.job_count OR gold.prev_week_count IS DISTINCT FROM earlier.prev_week_count
