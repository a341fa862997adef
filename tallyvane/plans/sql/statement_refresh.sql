-- The stored lines after all staged lines are merged.
-- uses: staged_lines, scan_table
SELECT n.* EXCLUDE (source_seq), if(o.line_id IS NULL, 'inserted', 'updated') AS merge_action
FROM staged_lines n
LEFT JOIN scan_table o USING (statement_type, company_id, fiscal_year, period_type, tid)
UNION ALL
SELECT *, 'kept'
FROM scan_table
ANTI JOIN staged_lines USING (statement_type, company_id, fiscal_year, period_type, tid)
