WITH listed AS (SELECT DISTINCT id, date_trunc('week', fetched_at)::DATE AS week FROM landed WHERE id IS NOT NULL),
states AS (
    SELECT fetch_week, id, bool_or(week = fetch_week) AS now, bool_or(week = fetch_week - 7) AS last_week, bool_or(week < fetch_week) AS ever
    FROM (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS fetch_week FROM listed), listed
    GROUP BY ALL
)
SELECT fetch_week,
    count(*) FILTER (now) AS n_listed,
    count(*) FILTER (now AND NOT ever) AS n_new,
    count(*) FILTER (now AND last_week) AS n_kept,
    count(*) FILTER (now AND ever AND NOT last_week) AS n_returned,
    count(*) FILTER (last_week AND NOT now) AS n_dropped
FROM states
GROUP BY fetch_week
