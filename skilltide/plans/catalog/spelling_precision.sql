SELECT phrase AS term,
    count(*) AS n_postings,
    count(*) FILTER (regexp_matches(text, '(^|[^\p{L}\p{N}_])' || regexp_escape(phrase) || '($|[^\p{L}\p{N}_])')) AS n_whole,
    n_whole / n_postings AS share_whole
FROM postings JOIN (SELECT DISTINCT phrase FROM phrases) ON contains(text, phrase)
GROUP BY phrase
