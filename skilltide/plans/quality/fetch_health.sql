WITH calls AS (
    SELECT date_trunc('week', fetched_at)::DATE AS fetch_week, fetch_id, answered, accepted,
        (SELECT count(*) FROM fetch_elements WHERE kept AND fetch_elements.fetch_id = fetches.fetch_id) AS n
    FROM fetches
)
SELECT fetch_week, count(fetch_id) AS n_fetches,
    count(*) FILTER (NOT answered) AS n_http_failed,
    count(*) FILTER (answered AND NOT accepted) AS n_unreadable,
    count(*) FILTER (accepted AND n = 0) AS n_empty,
    coalesce(sum(n), 0)::BIGINT AS n_records,
    n_records = 0 AS missed
FROM (SELECT unnest(generate_series(min(fetch_week), max(fetch_week), INTERVAL 7 DAY))::DATE AS fetch_week FROM calls)
LEFT JOIN calls USING (fetch_week)
GROUP BY fetch_week
