WITH sightings AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) + INTERVAL 240 HOUR AS breaks
    FROM (SELECT DISTINCT id, fetched_at FROM landed WHERE id IS NOT NULL)
)
SELECT id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS n_sightings
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY id ORDER BY fetched_at) AS session FROM sightings)
GROUP BY id, session
