WITH RECURSIVE family AS (
    SELECT skill_id AS head, skill_id AS member FROM skill_catalog
    UNION
    SELECT head, skill_id FROM family JOIN skill_catalog ON parent_id = member
)
SELECT head AS skill_id, name, count(DISTINCT member) AS n_members,
    count(id) FILTER (member = head) AS own_postings, count(DISTINCT id) AS family_postings
FROM family
JOIN skill_catalog ON skill_catalog.skill_id = head
LEFT JOIN catalog_mentions ON catalog_mentions.skill_id = member
GROUP BY head, name
