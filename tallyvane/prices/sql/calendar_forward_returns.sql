-- Returns from each filing date to its first three anniversaries.
-- uses: filing_dates, valid_prices
WITH anniversaries AS (
    SELECT *, CAST(filing_date + to_years(ahead) AS DATE) AS due
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS ahead FROM filing_dates)
)
SELECT a.company_id, fiscal_year, filing_date,
       max(close_adj) FILTER (ahead = 0) AS start_close,
       max(close_adj) FILTER (ahead = 1) / start_close - 1 AS return_1y,
       max(close_adj) FILTER (ahead = 2) / start_close - 1 AS return_2y,
       max(close_adj) FILTER (ahead = 3) / start_close - 1 AS return_3y
FROM anniversaries a
ASOF JOIN valid_prices p ON p.company_id = a.company_id AND a.due >= p.price_date
WHERE due - price_date <= 35
GROUP BY a.company_id, fiscal_year, filing_date
HAVING start_close IS NOT NULL
