-- The requests that are not stored, delivered or known not to exist.
-- uses: request_grid, decoded_responses
SELECT company_id, fiscal_year, period_type, statement_type,
       count(seq) AS attempts, max(fetched_at) AS last_attempt_at
FROM request_grid
ANTI JOIN statement_lines USING (company_id, fiscal_year, period_type, statement_type)
LEFT JOIN decoded_responses USING (company_id, fiscal_year, period_type, statement_type)
GROUP BY ALL
HAVING count(*) FILTER (
    status = 'ok' OR error_text = 'specified statement was not found for company') = 0
