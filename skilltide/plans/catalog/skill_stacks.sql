WITH RECURSIVE totals AS (SELECT skill_id, count(*) AS n FROM catalog_mentions GROUP BY skill_id),
partners AS (
    SELECT a.skill_id, b.skill_id AS partner_id
    FROM catalog_mentions AS a
    JOIN catalog_mentions AS b ON a.id = b.id AND a.skill_id <> b.skill_id
    JOIN totals AS total_a ON total_a.skill_id = a.skill_id
    JOIN totals AS total_b ON total_b.skill_id = b.skill_id
    GROUP BY a.skill_id, b.skill_id, total_a.n, total_b.n
    HAVING count(*) >= 2
    QUALIFY row_number() OVER (PARTITION BY a.skill_id ORDER BY count(*) / (total_a.n + total_b.n - count(*)) DESC, b.skill_id) = 1
),
links AS (SELECT skill_id AS here, partner_id AS there FROM partners UNION SELECT partner_id, skill_id FROM partners),
reach AS (
    SELECT skill_id, skill_id AS reached FROM totals
    UNION
    SELECT skill_id, there FROM reach JOIN links ON here = reached
)
SELECT skill_id, partner_id, min(reached) AS stack_id, count(*) AS stack_size
FROM reach LEFT JOIN partners USING (skill_id)
GROUP BY skill_id, partner_id
