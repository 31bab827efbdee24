WITH sightings AS (
    SELECT * FROM landed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY record_id DESC) = 1
),
compared AS (
    SELECT id, fetched_at, record_id, row_number() OVER in_order = 1 AS is_first,
        list_filter([
            CASE WHEN position IS DISTINCT FROM lag(position) OVER in_order THEN 'position' END,
            CASE WHEN company IS DISTINCT FROM lag(company) OVER in_order THEN 'company' END,
            CASE WHEN description IS DISTINCT FROM lag(description) OVER in_order THEN 'description' END,
            CASE WHEN location IS DISTINCT FROM lag(location) OVER in_order THEN 'location' END,
            CASE WHEN tags IS DISTINCT FROM lag(tags) OVER in_order THEN 'tags' END,
            CASE WHEN date IS DISTINCT FROM lag(date) OVER in_order THEN 'date' END,
            CASE WHEN salary_min IS DISTINCT FROM lag(salary_min) OVER in_order THEN 'salary_min' END,
            CASE WHEN salary_max IS DISTINCT FROM lag(salary_max) OVER in_order THEN 'salary_max' END
        ], lambda name: name IS NOT NULL AND NOT is_first) AS changed
    FROM sightings
    WINDOW in_order AS (PARTITION BY id ORDER BY fetched_at)
),
numbered AS (
    SELECT *, (count(*) FILTER (is_first OR len(changed) > 0) OVER (PARTITION BY id ORDER BY fetched_at))::INT AS version_no FROM compared
)
SELECT id, version_no, arg_min(record_id, fetched_at) AS record_id, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    count(*) AS n_sightings, arg_min(changed, fetched_at) AS changed_fields
FROM numbered
GROUP BY id, version_no
