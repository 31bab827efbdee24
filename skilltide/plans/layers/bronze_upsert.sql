SELECT id, position, company, description, location, tags, date, salary_min, salary_max, record_id, fetched_at,
    CASE
        WHEN NOT was_stored THEN 'inserted'
        WHEN landed_at >= TIMESTAMP '2026-06-01' THEN 'updated'
        WHEN in_batch THEN 'stale'
        ELSE 'untouched'
    END AS action
FROM postings
JOIN (
    SELECT id, min(landed_at) < TIMESTAMP '2026-06-01' AS was_stored, max(landed_at) >= TIMESTAMP '2026-06-01' AS in_batch
    FROM landed GROUP BY id
) USING (id)
