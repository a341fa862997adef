-- The ten columns from which the returns are computed.
-- uses: join_roic_prices
SELECT company_id, ticker, sector_name, fiscal_year, filing_date, invested_capital,
       avg_invested_capital, ebit, roic, close_adj_at_filing_date
FROM join_roic_prices
