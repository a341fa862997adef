-- The stored lines after the winning lines are merged with their nulls.
-- uses: winning_lines, scan_table
SELECT n.*, if(o.line_id IS NULL, 'inserted', 'updated') AS merge_action
FROM winning_lines n
LEFT JOIN scan_table o USING (statement_type, company_id, fiscal_year, period_type, tid)
UNION ALL
SELECT *, NULL, 'kept'
FROM scan_table
ANTI JOIN winning_lines USING (statement_type, company_id, fiscal_year, period_type, tid)
