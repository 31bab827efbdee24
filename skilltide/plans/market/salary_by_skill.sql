SELECT skill, seniority, count(*) AS n_postings,
    quantile_cont(pay, 0.25) AS pay_p25, quantile_cont(pay, 0.5) AS pay_median, quantile_cont(pay, 0.75) AS pay_p75
FROM mentions JOIN labels_by_id USING (id)
WHERE pay IS NOT NULL
GROUP BY skill, seniority
