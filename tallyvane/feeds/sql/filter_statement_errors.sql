-- The ok statement responses.
-- uses: decoded_responses
SELECT seq, statement_type, company_id, fiscal_year, period_type,
       CAST(len(records) AS INT) AS record_count
FROM decoded_responses
WHERE feed = 'statement' AND status = 'ok'
