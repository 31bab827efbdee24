SELECT path, files.fetched_at,
    coalesce(sum(len(objects)) FILTER (line_no > 0), 0)::BIGINT AS line_records,
    count(*) FILTER (line_no > 0 AND objects IS NULL) AS bad_lines,
    max(len(objects)) FILTER (line_no = 0) AS whole_records,
    CASE
        WHEN line_records = 0 AND bad_lines = 0 THEN 'empty'
        WHEN bad_lines = 0 THEN 'ok'
        WHEN whole_records IS NOT NULL THEN 'multiline'
        ELSE 'damaged'
    END AS verdict
FROM files LEFT JOIN documents_in_files USING (path)
GROUP BY path, files.fetched_at
