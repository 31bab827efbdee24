WITH snapshots AS (
    SELECT 'before' AS state, arg_min(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM fetches WHERE accepted GROUP BY raw_key
    UNION ALL
    SELECT 'after', fetch_id FROM landed_fetches
),
newest AS (
    SELECT state, lower(concat_ws(' ', element ->> 'position', element ->> 'description')) AS text, element ->> 'date' AS date
    FROM fetch_elements JOIN snapshots USING (fetch_id)
    WHERE kept AND (element ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state, element ->> 'id' ORDER BY fetched_at DESC, element_no DESC) = 1
)
SELECT date_trunc('week', CASE WHEN regexp_matches(date, '^\d{4}-\d\d-\d\d') AND date NOT LIKE '0000%' THEN try_cast(date[1:10] AS DATE) END)::DATE AS ingest_week,
    term AS skill,
    count(*) FILTER (state = 'before') AS old_count,
    count(*) FILTER (state = 'after') AS job_count
FROM newest JOIN known_skills ON contains(text, term)
GROUP BY ALL
