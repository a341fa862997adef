-- Each landed line with the request that it answers.
-- uses: typed_line_records
SELECT seq, record_pos, statement_type, company_id, fiscal_year, period_type, tid
FROM typed_line_records
