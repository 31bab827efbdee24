SELECT id, position, company, description, location, tags, date, salary_min, salary_max, record_id, fetched_at, n_copies, first_fetched_at
FROM postings
JOIN (SELECT id, count(DISTINCT record_id) AS n_copies, min(fetched_at) AS first_fetched_at FROM landed GROUP BY id) USING (id)
