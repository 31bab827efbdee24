WITH period AS (
    SELECT term AS skill, week_no,
        (SELECT count(*) FROM mentions
         WHERE skill = term AND ingest_week = (SELECT max(ingest_week) FROM postings) - 7 * (12 - week_no::INT)) AS job_count
    FROM known_skills, generate_series(1, 12) AS weeks(week_no)
),
fitted AS (
    SELECT skill, sum(job_count)::BIGINT AS total, round(regr_slope(job_count, week_no), 6) + 0.0 AS slope FROM period GROUP BY skill
)
SELECT *, (row_number() OVER (ORDER BY slope DESC, skill))::INT AS rank FROM fitted WHERE total > 0
