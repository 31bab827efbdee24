WITH spans AS (
    SELECT id, (max(fetched_at)::DATE - min(fetched_at)::DATE)::INT AS days,
        (SELECT max(fetched_at)::DATE FROM landed) - max(fetched_at)::DATE > 14 AS closed
    FROM landed
    GROUP BY id
),
listed AS (SELECT skill, days, closed FROM mentions JOIN spans USING (id)),
closings AS (
    SELECT skill, days,
        (SELECT count(*) FROM listed WHERE listed.skill = closing.skill AND listed.days >= closing.days) AS n_at_risk,
        count(*) AS n_closed
    FROM listed AS closing
    WHERE closed
    GROUP BY skill, days
)
SELECT *, product(1 - n_closed / n_at_risk) OVER (PARTITION BY skill ORDER BY days) AS still_listed FROM closings
