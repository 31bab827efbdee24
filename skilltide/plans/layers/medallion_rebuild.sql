WITH weekly AS (
    SELECT date_trunc('week', CASE WHEN regexp_matches(date, '^\d{4}-\d\d-\d\d') AND date NOT LIKE '0000%' THEN try_cast(date[1:10] AS DATE) END)::DATE AS ingest_week,
        term AS skill, count(*) AS job_count
    FROM file_postings JOIN known_skills ON contains(lower(concat_ws(' ', position, description)), term)
    GROUP BY ALL
)
SELECT *,
    job_count - coalesce(prev_week_count, 0) AS delta,
    CASE WHEN prev_week_count IS NULL THEN 'new' WHEN delta > 0 THEN 'up' WHEN delta < 0 THEN 'down' ELSE 'flat' END AS status
FROM (SELECT *, lag(job_count) OVER (PARTITION BY skill ORDER BY ingest_week NULLS FIRST) AS prev_week_count FROM weekly)
