-- Each valid price with the greatest fiscal year filed before it.
-- uses: valid_prices, roic_panel, filing_dates
SELECT company_id, price_date, close_adj, fiscal_year, filing_date, avg_invested_capital, roic,
       CAST(price_date - filing_date AS INT) AS age_days
FROM roic_panel
JOIN filing_dates USING (company_id, fiscal_year)
JOIN valid_prices USING (company_id)
WHERE filing_date < price_date
QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY company_id, price_date)
