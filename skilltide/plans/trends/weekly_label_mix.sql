SELECT ingest_week, count(*) AS n_postings,
    count(*) FILTER (seniority = 'junior') AS n_junior,
    count(*) FILTER (seniority = 'pleno') AS n_pleno,
    count(*) FILTER (seniority = 'senior') AS n_senior,
    count(*) FILTER (seniority = 'unspecified') AS n_no_level,
    count(*) FILTER (work_mode = 'remote') AS n_remote,
    count(*) FILTER (work_mode = 'hybrid') AS n_hybrid,
    count(*) FILTER (work_mode = 'onsite') AS n_onsite,
    count(*) FILTER (work_mode = 'unspecified') AS n_no_mode,
    n_remote / nullif(n_postings - n_no_mode, 0) AS remote_share
FROM postings JOIN labels_by_id USING (id)
GROUP BY ingest_week
