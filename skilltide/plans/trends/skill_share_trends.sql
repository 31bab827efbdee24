SELECT *,
    job_count / nullif(n_postings, 0) AS share,
    sum(job_count) OVER four_weeks / nullif(sum(n_postings) OVER four_weeks, 0) AS share_4w
FROM calendar
WINDOW four_weeks AS (PARTITION BY skill ORDER BY ingest_week ROWS 3 PRECEDING)
