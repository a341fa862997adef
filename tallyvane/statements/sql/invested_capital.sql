-- Yearly invested capital.
-- uses: annual_metrics
SELECT company_id, ticker, fiscal_year, amount AS invested_capital, lines_used
FROM annual_metrics
WHERE metric = 'invested_capital'
