WITH known_at_report AS (
    SELECT report_week, ingest_week, text
    FROM (SELECT DISTINCT id, ingest_week AS report_week FROM copies) JOIN copies USING (id)
    WHERE landed_at < report_week + INTERVAL '7 days 8 hours'
    QUALIFY row_number() OVER (PARTITION BY id, report_week ORDER BY fetched_at DESC, record_id DESC) = 1
),
reported AS (
    SELECT ingest_week, term AS skill, count(*) AS n
    FROM known_at_report JOIN known_skills ON contains(text, term)
    WHERE ingest_week = report_week
    GROUP BY ALL
)
SELECT ingest_week, skill, coalesce(n, 0) AS reported_count, coalesce(job_count, 0) AS final_count, final_count - reported_count AS revision
FROM reported FULL JOIN counts USING (ingest_week, skill)
WHERE ingest_week IS NOT NULL
