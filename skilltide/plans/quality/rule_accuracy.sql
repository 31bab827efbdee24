WITH reviews AS (
    SELECT * FROM posting_reviews QUALIFY row_number() OVER (PARTITION BY id ORDER BY reviewed_at DESC, review_id DESC) = 1
),
outcomes AS (
    SELECT unnest(['seniority', 'work_mode']) AS attribute,
        unnest([reviews.seniority, reviews.work_mode]) AS reviewed_label,
        unnest([labels_by_id.seniority, labels_by_id.work_mode]) AS rule_label
    FROM reviews JOIN labels_by_id USING (id)
)
SELECT attribute, reviewed_label, rule_label, count(*) AS n_postings,
    count(*) / sum(count(*)) OVER (PARTITION BY attribute, reviewed_label) AS share
FROM outcomes
WHERE reviewed_label IS NOT NULL
GROUP BY attribute, reviewed_label, rule_label
