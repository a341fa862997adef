-- Companies connected by chains of shared tickers.
WITH RECURSIVE held AS (
    SELECT DISTINCT company_id, ticker
    FROM (SELECT * FROM ticker_catalog UNION ALL BY NAME SELECT * FROM companies)
), reach (company_id, other_id) AS (
    SELECT company_id, company_id FROM held
    UNION
    SELECT reach.company_id, far.company_id
    FROM reach
    JOIN held near ON near.company_id = reach.other_id AND near.ticker <> ''
    JOIN held far ON far.ticker = near.ticker
)
SELECT company_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size
FROM reach
GROUP BY company_id
