-- Each stored line with the target that it goes to.
-- uses: scan_table
SELECT CASE statement_type
           WHEN 'bs' THEN 'balance_sheets'
           WHEN 'pl' THEN 'income_statements'
           WHEN 'cf' THEN 'cash_flows'
           ELSE 'other'
       END AS target, *
FROM scan_table
