-- The stored values that the staged lines would change.
-- uses: staged_lines
SELECT statement_type, company_id, fiscal_year, period_type, tid, o.value_chosen AS old_value,
       n.value_chosen AS new_value, new_value - old_value AS value_change, source_seq
FROM statement_lines o
JOIN staged_lines n USING (statement_type, company_id, fiscal_year, period_type, tid)
WHERE old_value IS DISTINCT FROM new_value
