SELECT mentions.ingest_week, skill, count(*) AS old_count, count(token_mentions.text) AS new_count, old_count - new_count AS removed
FROM mentions LEFT JOIN token_mentions USING (id, skill)
GROUP BY mentions.ingest_week, skill
