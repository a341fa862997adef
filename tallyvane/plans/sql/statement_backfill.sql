-- The stored lines after the annual statements under all unloaded tickers are merged.
-- uses: staged_lines, scan_table, missing_companies
WITH wanted AS (
    SELECT * EXCLUDE (source_seq)
    FROM staged_lines
    WHERE fiscal_year BETWEEN 2008 AND 2017 AND period_type = 'fy'
      AND statement_type IN ('bs', 'pl')
      AND company_id IN (
          SELECT company_id FROM ticker_catalog
          WHERE ticker IN (SELECT ticker FROM missing_companies WHERE statement_type = 'bs'))
)
SELECT n.*, if(o.line_id IS NULL, 'inserted', 'updated') AS merge_action
FROM wanted n
LEFT JOIN scan_table o USING (statement_type, company_id, fiscal_year, period_type, tid)
UNION ALL
SELECT *, 'kept'
FROM scan_table
ANTI JOIN wanted USING (statement_type, company_id, fiscal_year, period_type, tid)
