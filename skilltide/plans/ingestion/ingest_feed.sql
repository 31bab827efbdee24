SELECT fetch_id, raw_key,
    CASE WHEN NOT accepted THEN 'rejected' WHEN fetch_id IN (SELECT fetch_id FROM landed_fetches) THEN 'landed' ELSE 'replaced' END AS outcome,
    CASE WHEN accepted THEN count(*) FILTER (kept) END AS n_kept,
    CASE WHEN accepted THEN count(element_no) - n_kept END AS n_dropped
FROM fetches LEFT JOIN fetch_elements USING (fetch_id)
GROUP BY fetch_id, raw_key, accepted
