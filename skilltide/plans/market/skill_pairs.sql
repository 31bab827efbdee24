WITH totals AS (SELECT skill, count(*) AS n FROM mentions GROUP BY skill)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS n_both, total_a.n AS n_a, total_b.n AS n_b,
    n_both * (SELECT count(*) FROM postings) / (n_a * n_b) AS lift
FROM mentions AS a
JOIN mentions AS b ON a.id = b.id AND a.skill < b.skill
JOIN totals AS total_a ON total_a.skill = a.skill
JOIN totals AS total_b ON total_b.skill = b.skill
GROUP BY a.skill, b.skill, total_a.n, total_b.n
