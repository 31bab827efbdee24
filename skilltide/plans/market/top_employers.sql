SELECT skill, (row_number() OVER (PARTITION BY skill ORDER BY n_postings DESC, company))::INT AS rank, company, n_postings, share
FROM (
    SELECT skill, company, count(*) AS n_postings, count(*) / sum(count(*)) OVER (PARTITION BY skill) AS share
    FROM mentions GROUP BY skill, company
)
WHERE company <> ''
QUALIFY rank <= 10
