WITH weekly AS (
    SELECT ingest_week, skill, company, count(*) AS n FROM mentions WHERE ingest_week IS NOT NULL AND company IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT ingest_week, skill, company, coalesce(n, 0) AS job_count, coalesce(n_before, 0) AS prev_week_count
    FROM weekly FULL JOIN (SELECT ingest_week + 7 AS ingest_week, skill, company, n AS n_before FROM weekly) USING (ingest_week, skill, company)
)
SELECT ingest_week, skill,
    (row_number() OVER (PARTITION BY ingest_week, skill ORDER BY abs(job_count - prev_week_count) DESC, company))::INT AS rank,
    company, job_count, prev_week_count, job_count - prev_week_count AS delta
FROM compared
WHERE delta <> 0
    AND ingest_week > (SELECT min(ingest_week) FROM postings WHERE company IS NOT NULL)
    AND ingest_week <= (SELECT max(ingest_week) FROM postings WHERE company IS NOT NULL)
QUALIFY rank <= 3
