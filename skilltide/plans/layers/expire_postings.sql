-- A posting is still expired if its newest copy of all is an old one that had landed by the cut-off.
WITH expired AS (
    SELECT record_id FROM landed
    WHERE landed_at < TIMESTAMP '2026-06-01' AND fetched_at < TIMESTAMP '2026-06-01' - INTERVAL 21 DAY
)
SELECT ingest_week, skill, count(*) AS job_count,
    count(*) FILTER (is_expired) AS n_expired,
    count(*) FILTER (NOT is_expired) AS n_kept
FROM (SELECT *, record_id IN (FROM expired) AS is_expired FROM mentions)
GROUP BY ALL
