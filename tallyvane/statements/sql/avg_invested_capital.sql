-- Capital averaged with that of the nearest earlier year.
-- uses: invested_capital
SELECT company_id, ticker, fiscal_year, invested_capital,
       (invested_capital + lag(invested_capital) OVER history) / 2 AS avg_invested_capital
FROM invested_capital
WINDOW history AS (PARTITION BY company_id ORDER BY fiscal_year)
