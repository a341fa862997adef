-- Balance sheets with one column per item.
SELECT company_id, fiscal_year, period_type,
       max(value) FILTER (item = 'Cash') AS cash,
       max(value) FILTER (item = 'Receivables') AS receivables,
       max(value) FILTER (item = 'Inventory') AS inventory,
       max(value) FILTER (item = 'Current Assets') AS current_assets,
       max(value) FILTER (item = 'Plant and Equipment') AS plant_and_equipment,
       max(value) FILTER (item = 'Intangibles') AS intangibles,
       max(value) FILTER (item = 'Long-Term Assets') AS long_term_assets,
       max(value) FILTER (item = 'Total Assets') AS total_assets,
       max(value) FILTER (item = 'Payables') AS payables,
       max(value) FILTER (item = 'Short-Term Debt') AS short_term_debt,
       max(value) FILTER (item = 'Long-Term Debt') AS long_term_debt,
       max(value) FILTER (item = 'Total Liabilities') AS total_liabilities,
       max(value) FILTER (item = 'Equity') AS equity,
       max(value) FILTER (item = 'Liabilities and Equity') AS liabilities_and_equity
FROM (SELECT *, standardised_name AS item, value_chosen AS value FROM statement_lines)
WHERE statement_type = 'bs'
GROUP BY ALL
