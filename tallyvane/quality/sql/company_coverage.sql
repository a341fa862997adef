-- What each table holds for each company.
SELECT company_id, bool_or(source = 'catalog') AS in_catalog,
       bool_or(source = 'profile') AS has_profile,
       count(DISTINCT fiscal_year) FILTER (statement_type = 'bs' AND period_type = 'fy')
           AS bs_years,
       count(DISTINCT fiscal_year) FILTER (statement_type = 'pl' AND period_type = 'fy')
           AS pl_years,
       count(DISTINCT fiscal_year) FILTER (filing_date IS NOT NULL) AS filing_years,
       count(DISTINCT price_date) AS price_days,
       min(price_date) AS first_price_date, max(price_date) AS last_price_date
FROM (
    SELECT 'catalog' AS source, * FROM ticker_catalog
    UNION ALL BY NAME SELECT 'profile' AS source, * FROM companies
    UNION ALL BY NAME SELECT 'line' AS source, * FROM statement_lines
    UNION ALL BY NAME SELECT 'filing' AS source, * FROM filings
    UNION ALL BY NAME SELECT 'quote' AS source, * FROM price_quotes
)
GROUP BY company_id
