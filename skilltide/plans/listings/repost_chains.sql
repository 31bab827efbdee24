WITH RECURSIVE links AS (
    SELECT a.id AS here, b.id AS there
    FROM postings AS a JOIN postings AS b USING (company, description)
    WHERE company <> '' AND description <> ''
    UNION
    SELECT a.id, b.id
    FROM postings AS a JOIN postings AS b USING (company, position, location, salary_min, salary_max)
    WHERE company <> '' AND salary_min > 0
),
reach AS (
    SELECT id, id AS reached FROM postings
    UNION
    SELECT id, there FROM reach JOIN links ON here = reached
)
SELECT id, min(reached) AS chain_id, count(*) AS chain_size FROM reach GROUP BY id
