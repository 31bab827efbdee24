SELECT * EXCLUDE (line_no, element_no) FROM file_records
WHERE fetched_at IS NULL OR fetched_at::DATE BETWEEN DATE '2026-06-01' AND DATE '2026-06-07'
