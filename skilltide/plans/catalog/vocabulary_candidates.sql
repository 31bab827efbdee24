WITH uses AS (
    SELECT company, ingest_week >= (SELECT max(ingest_week) FROM postings) - 21 AS recent,
        unnest(list_distinct(regexp_extract_all(text, '[\p{L}\p{N}]+'))) AS word
    FROM postings
    WHERE ingest_week IS NOT NULL
),
scored AS (
    SELECT word, count(*) FILTER (recent) AS n_recent, count(*) FILTER (NOT recent) AS n_earlier,
        count(DISTINCT company) FILTER (recent) AS n_companies, (n_recent + 1) / (n_earlier + 1) AS score
    FROM uses
    WHERE word NOT IN (SELECT term FROM known_skills UNION SELECT phrase FROM phrases)
    GROUP BY word
)
SELECT word, (row_number() OVER (ORDER BY score DESC, n_recent DESC, word))::INT AS rank, n_recent, n_earlier, n_companies, score
FROM scored
WHERE n_companies >= 3
QUALIFY rank <= 100
