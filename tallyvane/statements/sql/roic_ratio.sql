-- EBIT over average capital, before incomplete years are dropped.
-- uses: avg_invested_capital, ebit
SELECT c.*, e.ebit, nullif(e.ebit / c.avg_invested_capital, 'nan') AS roic
FROM avg_invested_capital c JOIN ebit e USING (company_id, fiscal_year)
