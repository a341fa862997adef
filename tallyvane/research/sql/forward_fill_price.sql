-- Each filing price, or the last one known.
-- uses: join_roic_prices
SELECT company_id, fiscal_year, close_adj_at_filing_date,
       last_value(close_adj_at_filing_date IGNORE NULLS)
           OVER (PARTITION BY company_id ORDER BY fiscal_year) AS filled_price
FROM join_roic_prices
