SELECT company, skill, count(*) AS n_postings, min(ingest_week) AS first_week, max(ingest_week) AS last_week,
    ((first_week - company_first) // 7)::INT AS weeks_before, ((company_last - last_week) // 7)::INT AS weeks_after
FROM mentions
JOIN (SELECT company, min(ingest_week) AS company_first, max(ingest_week) AS company_last FROM postings GROUP BY company) USING (company)
WHERE company <> '' AND ingest_week IS NOT NULL
GROUP BY company, skill, company_first, company_last
