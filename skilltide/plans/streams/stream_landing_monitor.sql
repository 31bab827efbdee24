SELECT fetched_at::DATE AS fetch_day, count(*) AS n_rows,
    count(DISTINCT record_id) AS n_records,
    count(DISTINCT record_id) FILTER (id IS NULL) AS n_null_id,
    count(DISTINCT record_id) FILTER (landed_at > fetched_at + INTERVAL 24 HOUR) AS n_late,
    max(landed_at) AS last_landed_at
FROM landed
GROUP BY ALL
