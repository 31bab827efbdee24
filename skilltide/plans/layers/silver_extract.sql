SELECT id, position, company, description, location, tags, date, salary_min, salary_max, skills, seniority, work_mode, ingest_week
FROM silver
