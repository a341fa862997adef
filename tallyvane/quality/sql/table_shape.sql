-- Rows and columns of the stored tables and the metric views.
-- uses: invested_capital, ebit
SELECT 'ticker_catalog' AS relation_name, count(*) AS row_count, 4 AS column_count
FROM ticker_catalog
UNION ALL SELECT 'companies', count(*), 7 FROM companies
UNION ALL SELECT 'statement_lines', count(*), 15 FROM statement_lines
UNION ALL SELECT 'price_quotes', count(*), 6 FROM price_quotes
UNION ALL SELECT 'filings', count(*), 3 FROM filings
UNION ALL SELECT 'invested_capital', count(*), 5 FROM invested_capital
UNION ALL SELECT 'ebit', count(*), 5 FROM ebit
