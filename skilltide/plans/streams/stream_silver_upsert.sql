SELECT id, record_id, skills, seniority, work_mode, ingest_week FROM silver
