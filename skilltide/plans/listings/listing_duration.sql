WITH spans AS (
    SELECT id, max(fetched_at)::DATE - min(fetched_at)::DATE AS days,
        (SELECT max(fetched_at)::DATE FROM landed) - max(fetched_at)::DATE > 14 AS closed
    FROM landed
    GROUP BY id
)
SELECT skill, count(*) FILTER (NOT closed) AS n_open, count(*) FILTER (closed) AS n_closed,
    avg(days) FILTER (closed) AS mean_days, (max(days) FILTER (closed))::INT AS max_days
FROM mentions JOIN spans USING (id)
GROUP BY skill
