-- The worst fall from a peak in the 365 days after each filing.
-- uses: valid_prices, roic_panel, filing_dates
SELECT company_id, fiscal_year, filing_date, roic, count(*) AS price_days,
       min(drawdown) AS max_drawdown, first(price_date ORDER BY drawdown, price_date) AS trough_date
FROM (
    SELECT *, close_adj / max(close_adj) OVER (
               PARTITION BY company_id, fiscal_year ORDER BY price_date) - 1 AS drawdown
    FROM roic_panel
    JOIN filing_dates USING (company_id, fiscal_year)
    JOIN valid_prices USING (company_id)
    WHERE price_date BETWEEN filing_date AND filing_date + 365
)
GROUP BY ALL
HAVING count(*) >= 2
