SELECT field,
    CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'decimal' ELSE lower(kind) END AS json_type,
    count(*) AS n_records, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    field IN ('id', 'position', 'company', 'description', 'location', 'tags', 'date', 'salary_min', 'salary_max') AS declared
FROM (SELECT fetched_at, unnest(json_keys(element)) AS field, unnest(json_type(element, '$.*')) AS kind FROM fetch_elements WHERE kept)
GROUP BY ALL
