WITH RECURSIVE subsets AS (
    SELECT id, skill AS bundle, skill AS last_skill, 1 AS n_skills FROM mentions
    UNION ALL
    SELECT id, bundle || ' + ' || skill, skill, n_skills + 1
    FROM subsets JOIN mentions USING (id)
    WHERE skill > last_skill AND n_skills < 5
)
SELECT bundle, n_skills, count(*) AS n_postings, n_postings / (SELECT count(*) FROM postings) AS support
FROM subsets
WHERE n_skills >= 3
GROUP BY bundle, n_skills
HAVING n_postings >= 2 AND n_postings * 100 >= (SELECT count(*) FROM postings)
