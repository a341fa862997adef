-- The market's study of the merged profiles, lines and prices.
-- uses: upsert_profiles, statement_refresh, winning_prices, current_prices
WITH companies AS (SELECT * FROM upsert_profiles),
statement_lines AS (SELECT * FROM statement_refresh),
price_quotes AS (
    SELECT *, 1 AS seq FROM current_prices
    UNION ALL
    SELECT *, 2 FROM winning_prices SEMI JOIN upsert_profiles USING (company_id)
)
SELECT * FROM (${roic_study_market})
