-- The definitions that the statements have in common. Times are UTC, without a zone.
WITH
landed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at, make_timestamp(epoch_us(landed_at)) AS landed_at)
    FROM raw_postings
),
fetches AS (
    SELECT *,
        coalesce(http_status < 400, false) AS answered,
        coalesce(http_status < 400 AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' END, false) AS accepted,
        strftime(fetched_at, 'raw/jobs/%Y/%m/%d/jobs_%Y%m%dT%H%M%SZ.json') AS raw_key
    FROM (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at) FROM feed_fetches)
),
fetch_elements AS (
    SELECT *, json_type(element) = 'OBJECT' AND list_contains(json_keys(element), 'id') AS kept
    FROM (
        SELECT fetch_id, fetched_at, unnest(elements) AS element, generate_subscripts(elements, 1) - 1 AS element_no
        FROM (SELECT *, json_extract(CASE WHEN accepted THEN payload END, '$[*]') AS elements FROM fetches)
    )
),
landed_fetches AS (
    SELECT * FROM fetches
    WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY raw_key ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
files AS (
    SELECT *, try_strptime(regexp_extract(path, 'jobs_(\d{8}T\d{6})Z\.json$', 1), '%Y%m%dT%H%M%S') AS fetched_at
    FROM raw_files
),
-- Each line that is not blank, and each whole body as line 0, with its objects or null if it is bad.
documents_in_files AS (
    SELECT path, fetched_at, line_no,
        CASE json_type(document)
            WHEN 'OBJECT' THEN [document]
            WHEN 'ARRAY' THEN CASE
                WHEN len(list_filter(json_extract(document, '$[*]'), lambda e: coalesce(json_type(e), '') <> 'OBJECT')) = 0
                THEN json_extract(document, '$[*]') END
        END AS objects
    FROM (
        SELECT *, (CASE WHEN json_valid(line) THEN line END)::JSON AS document
        FROM (
            SELECT path, fetched_at, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
            FROM (SELECT *, list_prepend(body, regexp_split_to_array(body, '\r\n|\r|\n')) AS lines FROM files)
        )
        WHERE regexp_matches(line, '\S')
    )
),
-- One row per record, and one with a null record per bad line.
file_entries AS (
    SELECT path, fetched_at, line_no, unnest(entries) AS record, generate_subscripts(entries, 1) AS element_no
    FROM (SELECT *, coalesce(objects, [NULL::JSON]) AS entries FROM documents_in_files WHERE line_no > 0)
),
file_records AS (
    SELECT path, fetched_at, line_no, element_no,
        record ->> 'id' AS id,
        record ->> 'position' AS position,
        record ->> 'company' AS company,
        record ->> 'description' AS description,
        record ->> 'location' AS location,
        CASE WHEN json_type(record, '$.tags') = 'ARRAY' THEN record ->> '$.tags[*]' END AS tags,
        record ->> 'date' AS date,
        CASE WHEN json_type(record, '$.salary_min') IN ('BIGINT', 'UBIGINT') THEN try_cast(record ->> 'salary_min' AS BIGINT) END AS salary_min,
        CASE WHEN json_type(record, '$.salary_max') IN ('BIGINT', 'UBIGINT') THEN try_cast(record ->> 'salary_max' AS BIGINT) END AS salary_max
    FROM file_entries
),
file_postings AS (
    SELECT * FROM file_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, path DESC, line_no DESC, element_no DESC) = 1
),
copies AS (
    SELECT *, date_trunc('week', day)::DATE AS ingest_week
    FROM (
        SELECT *,
            lower(concat_ws(' ', position, description)) AS text,
            CASE WHEN regexp_matches(date, '^\d{4}-\d\d-\d\d') AND date NOT LIKE '0000%' THEN try_cast(date[1:10] AS DATE) END AS day,
            CASE WHEN salary_min > 0 AND salary_min <= salary_max THEN (salary_min::DOUBLE + salary_max::DOUBLE) / 2 END AS pay
        FROM landed
    )
),
postings AS (
    SELECT * FROM copies
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1
),
mentions AS (
    SELECT postings.*, term AS skill FROM postings JOIN known_skills ON contains(text, term)
),
token_mentions AS (
    SELECT * FROM mentions
    WHERE regexp_matches(text, '(^|[^\p{L}\p{N}_])' || regexp_escape(skill) || '($|[^\p{L}\p{N}_])')
),
rule_matches AS (
    SELECT id, label_rules.*
    FROM postings JOIN label_rules ON contains(text, phrase)
    WHERE regexp_matches(text, '(^|[^\p{L}\p{N}_])' || regexp_escape(phrase) || '($|[^\p{L}\p{N}_])')
),
labels_by_id AS (
    SELECT id,
        coalesce(arg_min(label, rule_no) FILTER (attribute = 'seniority'), 'unspecified') AS seniority,
        coalesce(arg_min(label, rule_no) FILTER (attribute = 'work_mode'), 'unspecified') AS work_mode
    FROM postings LEFT JOIN rule_matches USING (id)
    GROUP BY id
),
silver AS (
    SELECT postings.*, coalesce(skills, []) AS skills, seniority, work_mode
    FROM postings
    JOIN labels_by_id USING (id)
    LEFT JOIN (SELECT id, list(skill ORDER BY skill) AS skills FROM mentions GROUP BY id) USING (id)
),
counts AS (
    SELECT ingest_week, skill, count(*) AS job_count FROM mentions GROUP BY ALL
),
gold AS (
    SELECT *,
        job_count - coalesce(prev_week_count, 0) AS delta,
        CASE WHEN prev_week_count IS NULL THEN 'new' WHEN delta > 0 THEN 'up' WHEN delta < 0 THEN 'down' ELSE 'flat' END AS status
    FROM (SELECT *, lag(job_count) OVER (PARTITION BY skill ORDER BY ingest_week NULLS FIRST) AS prev_week_count FROM counts)
),
dated_changes AS (
    SELECT *, lag(job_count) OVER (PARTITION BY skill ORDER BY ingest_week) AS prev_week_count, job_count - prev_week_count AS delta
    FROM counts
    WHERE ingest_week IS NOT NULL
),
calendar AS (
    SELECT ingest_week, term AS skill,
        coalesce((SELECT job_count FROM counts WHERE counts.ingest_week = weeks.ingest_week AND counts.skill = term), 0) AS job_count,
        (SELECT count(*) FROM postings WHERE postings.ingest_week = weeks.ingest_week) AS n_postings
    FROM (SELECT unnest(generate_series(min(ingest_week), max(ingest_week), INTERVAL 7 DAY))::DATE AS ingest_week FROM postings) AS weeks,
        known_skills
),
phrases AS (
    SELECT DISTINCT skill_id, lower(phrase) AS phrase
    FROM (SELECT skill_id, unnest(phrases) AS phrase FROM skill_catalog)
    WHERE phrase <> ''
),
catalog_mentions AS (
    SELECT DISTINCT id, ingest_week, skill_id
    FROM postings JOIN phrases ON contains(text, phrase)
    WHERE regexp_matches(text, '(^|[^\p{L}\p{N}_])' || regexp_escape(phrase) || '($|[^\p{L}\p{N}_])')
)
