WITH compared AS (
    SELECT now.ingest_week, now.skill, now.job_count, earlier.job_count AS prev_week_count,
        now.job_count / now.n_postings AS share,
        earlier.job_count / earlier.n_postings AS share_before,
        (now.job_count + earlier.job_count) / (now.n_postings + earlier.n_postings) AS pooled,
        now.n_postings, earlier.n_postings AS n_before
    FROM calendar AS now
    JOIN calendar AS earlier ON earlier.skill = now.skill AND earlier.ingest_week = now.ingest_week - 7
    WHERE now.n_postings > 0 AND earlier.n_postings > 0
),
scored AS (
    SELECT ingest_week, skill, job_count, prev_week_count, share_before * n_postings AS expected_count,
        (share - share_before) / nullif(sqrt(pooled * (1 - pooled) * (1 / n_postings + 1 / n_before)), 0) AS z_score
    FROM compared
),
tested AS (
    SELECT * EXCLUDE (z),
        sqrt(2 / pi()) * exp(-z * z / 2)
            / list_reduce(range(40, 0, -1)::DOUBLE[], lambda below, step: z + step / below, z) AS p_value
    FROM (SELECT *, greatest(abs(z_score), 0.5) AS z FROM scored WHERE z_score IS NOT NULL)
)
SELECT * EXCLUDE (scaled), min(scaled) OVER (PARTITION BY ingest_week ORDER BY p_value DESC) AS adjusted_p_value
FROM (SELECT *, p_value / cume_dist() OVER (PARTITION BY ingest_week ORDER BY p_value) AS scaled FROM tested)
QUALIFY adjusted_p_value <= 0.01
