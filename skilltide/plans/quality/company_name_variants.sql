WITH spellings AS (
    SELECT company, lower(trim(regexp_replace(company, '[\s\v\xa0]+', ' ', 'g'), ' ')) AS name, count(*) AS n_postings
    FROM postings
    GROUP BY company
)
SELECT company,
    first_value(company) OVER (PARTITION BY name ORDER BY n_postings DESC, company) AS usual_spelling,
    n_postings,
    (sum(n_postings) OVER (PARTITION BY name))::BIGINT AS company_postings
FROM spellings
WHERE name <> ''
QUALIFY company <> usual_spelling
