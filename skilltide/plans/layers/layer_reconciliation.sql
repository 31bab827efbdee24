SELECT (SELECT count(*) FROM landed) AS raw_rows,
    (SELECT count(*) FROM landed WHERE id IS NULL) AS null_id_rows,
    (SELECT count(id) - count(DISTINCT id) FROM landed) AS superseded_rows,
    (SELECT count(*) FROM postings) AS bronze_rows,
    (SELECT count(*) FROM postings) AS silver_rows,
    (SELECT count(*) FROM postings WHERE id NOT IN (SELECT id FROM mentions)) AS untagged,
    (SELECT count(*) FROM postings WHERE ingest_week IS NULL) AS undated,
    (SELECT count(*) FROM mentions) AS skill_mentions,
    (SELECT count(*) FROM counts) AS gold_rows,
    (SELECT coalesce(sum(job_count), 0)::BIGINT FROM counts) AS gold_total
