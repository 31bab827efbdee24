WITH candidates AS (
    SELECT skill, day,
        CASE WHEN regexp_full_match(date, '[0-9]{9,10}') THEN make_timestamp(date::BIGINT * 1000000)::DATE END AS by_epoch,
        CASE WHEN regexp_matches(date, '^\d\d/\d\d/\d{4}') AND date[7:10] <> '0000'
            THEN try_strptime(date[1:10], '%d/%m/%Y')::DATE END AS by_day_first,
        (SELECT min(fetched_at)::DATE FROM landed WHERE landed.id = mentions.id) AS by_first_fetch
    FROM mentions
)
SELECT date_trunc('week', coalesce(day, by_epoch, by_day_first, by_first_fetch))::DATE AS ingest_week, skill,
    count(day) AS n_dated, count(by_epoch) AS n_epoch, count(by_day_first) AS n_day_first,
    count(*) FILTER (coalesce(day, by_epoch, by_day_first) IS NULL) AS n_first_fetch,
    count(*) - count(day) AS gained, count(*) AS job_count
FROM candidates
GROUP BY ALL
