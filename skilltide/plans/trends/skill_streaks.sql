WITH steps AS (
    SELECT *, job_count - lag(job_count) OVER (PARTITION BY skill ORDER BY ingest_week) AS change FROM calendar
),
runs AS (
    SELECT *, ingest_week - 7 * (row_number() OVER (PARTITION BY skill, sign(change) ORDER BY ingest_week))::INT AS run
    FROM steps
    WHERE change <> 0
)
SELECT skill, min(ingest_week) AS first_week, max(ingest_week) AS last_week,
    CASE WHEN min(change) > 0 THEN 'up' ELSE 'down' END AS direction, count(*)::INT AS n_weeks, sum(change)::BIGINT AS total_change
FROM runs
GROUP BY skill, sign(change), run
HAVING count(*) >= 3
