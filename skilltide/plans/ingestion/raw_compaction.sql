SELECT date_trunc('week', files.fetched_at)::DATE AS fetch_week,
    count(DISTINCT path) AS n_files,
    count(record) AS n_records,
    count(DISTINCT record ->> 'id') AS n_ids,
    count(line_no) - count(record) AS n_bad_lines
FROM files LEFT JOIN file_entries USING (path)
GROUP BY ALL
