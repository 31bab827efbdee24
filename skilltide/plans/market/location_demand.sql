WITH placed AS (
    SELECT id, nullif(lower(trim(location, ' ')), '') AS place, count(*) OVER (PARTITION BY nullif(lower(trim(location, ' ')), '')) AS place_postings
    FROM postings
)
SELECT place, skill, count(*) AS n_postings, place_postings,
    n_postings / place_postings / (sum(n_postings) OVER (PARTITION BY skill) / (SELECT count(*) FROM postings)) AS concentration
FROM placed JOIN mentions USING (id)
GROUP BY place, skill, place_postings
