SELECT unnest(['parquet', 'orc']) AS format, *
FROM (
    SELECT 'bronze' AS layer, count(*) AS n_rows, coalesce(sum(length(description)), 0)::BIGINT AS n_chars,
        NULL::BIGINT AS n_mentions, NULL::BIGINT AS n_undated
    FROM postings
    UNION ALL
    SELECT 'silver', count(*), coalesce(sum(length(description)), 0)::BIGINT, coalesce(sum(len(skills)), 0)::BIGINT,
        count(*) FILTER (ingest_week IS NULL)
    FROM silver
    UNION ALL
    SELECT 'gold', count(*), NULL, coalesce(sum(job_count), 0)::BIGINT, count(*) FILTER (ingest_week IS NULL)
    FROM gold
)
