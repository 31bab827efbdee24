SELECT date_trunc('week', fetched_at)::DATE - 7 * weeks_back::INT AS window_start, term AS skill, count(DISTINCT id) AS n_listed
FROM copies JOIN known_skills ON contains(text, term), range(4) AS windows(weeks_back)
WHERE id IS NOT NULL
GROUP BY ALL
