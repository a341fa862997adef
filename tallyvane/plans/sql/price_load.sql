-- The price table after the known companies' prices of January 2017 are merged.
-- uses: winning_prices, current_prices
WITH wanted AS (
    SELECT * EXCLUDE (source_seq)
    FROM winning_prices SEMI JOIN companies USING (company_id)
    WHERE price_date BETWEEN '2017-01-01' AND '2017-01-31'
)
SELECT n.*, if(o.source_seq IS NULL, 'inserted', 'updated') AS merge_action
FROM wanted n LEFT JOIN current_prices o USING (company_id, price_date)
UNION ALL
SELECT * EXCLUDE (source_seq), 'kept'
FROM current_prices ANTI JOIN wanted USING (company_id, price_date)
