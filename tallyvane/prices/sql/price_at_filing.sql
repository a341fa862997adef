-- The latest current price on or before each filing date.
-- uses: filing_dates, current_prices, latest_profiles
SELECT f.company_id, c.ticker, c.sector_name, f.fiscal_year, f.filing_date, p.price_date,
       p.close_adj AS close_adj_at_filing_date
FROM filing_dates f
ASOF JOIN current_prices p ON p.company_id = f.company_id AND f.filing_date >= p.price_date
JOIN latest_profiles c ON c.company_id = f.company_id
