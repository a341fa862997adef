-- Every filled field of every ok profile response for a known company.
-- uses: payload_records
SELECT seq AS source_seq, company_id, field_name, record ->> field_name AS field_value
FROM (
    SELECT *, unnest(json_keys(record)) AS field_name FROM payload_records WHERE feed = 'profile'
) SEMI JOIN companies USING (company_id)
WHERE field_value IS NOT NULL
