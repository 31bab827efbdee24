WITH occurrences AS (
    SELECT id, skill, text, unnest(list_filter(range(1, length(text) + 1), lambda i: text[i:i + length(skill) - 1] = skill)) AS place
    FROM mentions ANTI JOIN token_mentions USING (id, skill)
)
SELECT skill,
    regexp_extract(substr(text, 1, place - 1), '[\p{L}\p{N}_]*$') || skill || regexp_extract(substr(text, place + length(skill)), '^[\p{L}\p{N}_]*') AS word,
    count(DISTINCT id) AS n_postings, min(id) AS example_id
FROM occurrences
GROUP BY ALL
