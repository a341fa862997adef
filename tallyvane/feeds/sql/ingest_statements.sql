-- The latest ok response to each annual request for a company in the catalog.
-- uses: filter_statement_errors, request_grid
SELECT statement_type, company_id, fiscal_year, period_type, seq, record_count
FROM filter_statement_errors
SEMI JOIN request_grid USING (statement_type, company_id, fiscal_year, period_type)
QUALIFY seq = max(seq) OVER (PARTITION BY statement_type, company_id, fiscal_year, period_type)
