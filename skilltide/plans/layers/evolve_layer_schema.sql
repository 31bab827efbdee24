SELECT id,
    coalesce((SELECT list(term ORDER BY term) FROM known_skills WHERE contains(lower(concat_ws(' ', position, description)), term)), []) AS skills,
    record ->> 'url' AS url,
    CASE WHEN json_type(record, '$.verified') = 'BOOLEAN' THEN (record ->> 'verified') = 'true' END AS verified,
    CASE WHEN json_type(record, '$.benefits') = 'ARRAY' THEN record ->> '$.benefits[*]' END AS benefits,
    record ->> '$.pay.currency' AS pay_currency,
    record ->> '$.pay.period' AS pay_period
FROM file_postings JOIN file_entries USING (path, line_no, element_no)
