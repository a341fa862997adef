-- Yearly earnings before interest and tax.
-- uses: annual_metrics
SELECT company_id, ticker, fiscal_year, amount AS ebit, lines_used
FROM annual_metrics
WHERE metric = 'ebit'
