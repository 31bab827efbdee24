SELECT week_label, trends_json, 'Trends for ' || week_label || ': ' || trends_json AS prompt
FROM (
    SELECT ingest_week::VARCHAR AS week_label,
        to_json(list(struct_pack(skill, job_count, prev_week_count, delta, status) ORDER BY skill))::VARCHAR AS trends_json
    FROM gold
    WHERE ingest_week IS NOT NULL
    GROUP BY ingest_week
)
