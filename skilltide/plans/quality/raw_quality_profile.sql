SELECT date_trunc('week', fetched_at)::DATE AS fetch_week, count(*) AS n_rows,
    count(DISTINCT record_id) AS n_records,
    count(DISTINCT id) AS n_ids,
    count(DISTINCT record_id) FILTER (id IS NULL) AS n_null_id,
    count(DISTINCT record_id) FILTER (coalesce(position, '') = '' AND coalesce(description, '') = '') AS n_no_text,
    count(DISTINCT record_id) FILTER (date IS NULL) AS n_null_date,
    count(DISTINCT record_id) FILTER (date IS NOT NULL AND day IS NULL) AS n_bad_date,
    count(DISTINCT record_id) FILTER (coalesce(salary_min, 0) <= 0 OR coalesce(salary_max, 0) <= 0) AS n_no_salary,
    count(DISTINCT record_id) FILTER (salary_max > 0 AND salary_min > salary_max) AS n_swapped_salary
FROM copies
GROUP BY ALL
