SELECT attribute, chosen, label AS overruled, count(DISTINCT id) AS n_postings, min(id) AS example_id
FROM (SELECT *, first_value(label) OVER (PARTITION BY id, attribute ORDER BY rule_no) AS chosen FROM rule_matches)
WHERE label <> chosen
GROUP BY ALL
