WITH reviews AS (
    SELECT * FROM posting_reviews QUALIFY row_number() OVER (PARTITION BY id ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT id, ingest_week,
    list_sort(list_filter(list_distinct(reviews.skills), lambda skill: NOT list_contains(silver.skills, skill))) AS missed,
    list_filter(silver.skills, lambda skill: NOT list_contains(reviews.skills, skill)) AS spurious
FROM reviews JOIN silver USING (id)
WHERE reviews.skills IS NOT NULL AND len(missed) + len(spurious) > 0
