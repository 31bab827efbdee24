WITH today AS (SELECT max(landed_at)::DATE AS day FROM landed),
settled AS (
    SELECT arrival - ingest_week AS landed_at_age
    FROM postings JOIN (SELECT id, min(landed_at)::DATE AS arrival FROM landed GROUP BY id) USING (id), today
    WHERE today.day - ingest_week >= 56
)
SELECT ingest_week, skill, job_count,
    avg((landed_at_age <= today.day - ingest_week)::INT) AS completeness,
    job_count / nullif(completeness, 0) AS expected_count
FROM counts, today, settled
WHERE today.day - ingest_week BETWEEN 0 AND 55
GROUP BY ingest_week, skill, job_count
