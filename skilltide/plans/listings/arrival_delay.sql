WITH delays AS (
    SELECT ingest_week, arrival, (arrival::DATE - day)::INT AS days
    FROM postings JOIN (SELECT id, min(landed_at) AS arrival FROM landed GROUP BY id) USING (id)
    WHERE day IS NOT NULL
)
SELECT ingest_week, count(*) AS n_postings,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(count(*) * 95 + 99) // 100] AS p95_days,
    max(days) AS max_days,
    count(*) FILTER (arrival >= ingest_week + INTERVAL '7 days 8 hours') AS n_missed_report
FROM delays
GROUP BY ingest_week
