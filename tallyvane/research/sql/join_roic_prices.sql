-- The company-years that have both a ROIC and a filing price.
-- uses: roic_panel, price_at_filing
SELECT company_id, fiscal_year, r.ticker, invested_capital, avg_invested_capital, ebit, roic,
       sector_name, filing_date, price_date, close_adj_at_filing_date
FROM roic_panel r JOIN price_at_filing USING (company_id, fiscal_year)
