SELECT raw_key, fetch_id, count(*) FILTER (kept) AS n_kept
FROM landed_fetches LEFT JOIN fetch_elements USING (fetch_id)
GROUP BY raw_key, fetch_id
