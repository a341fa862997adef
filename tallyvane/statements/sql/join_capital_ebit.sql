-- The company-years that have both metrics.
-- uses: invested_capital, ebit
SELECT company_id, c.ticker, fiscal_year, c.invested_capital, e.ebit
FROM invested_capital c JOIN ebit e USING (company_id, fiscal_year)
