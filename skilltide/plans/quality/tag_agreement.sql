WITH claims AS (
    SELECT term, contains(text, term) AS in_text,
        coalesce(list_contains(list_transform(tags, lambda tag: lower(trim(tag, ' '))), term), false) AS in_tags
    FROM known_skills LEFT JOIN postings ON true
)
SELECT term AS skill,
    count(*) FILTER (in_text AND in_tags) AS n_both,
    count(*) FILTER (in_text AND NOT in_tags) AS n_text_only,
    count(*) FILTER (NOT in_text AND in_tags) AS n_tag_only,
    n_both / nullif(n_both + n_text_only + n_tag_only, 0) AS agreement
FROM claims
GROUP BY term
