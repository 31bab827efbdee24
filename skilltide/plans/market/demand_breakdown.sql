SELECT skill, seniority, work_mode, count(DISTINCT id) AS n_postings, count(DISTINCT postings.company) AS n_companies
FROM postings JOIN labels_by_id USING (id) LEFT JOIN mentions USING (id)
GROUP BY CUBE (skill, seniority, work_mode)
HAVING n_postings > 0 AND (skill IS NOT NULL OR grouping(skill) = 1)
