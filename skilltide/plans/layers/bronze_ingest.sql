SELECT id, position, company, description, location, tags, date, salary_min, salary_max, fetched_at FROM file_postings
