SELECT * EXCLUDE (line_no, element_no) FROM file_records
