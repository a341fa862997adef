-- The accepted price that counts for each company and date.
-- uses: explode_prices
SELECT company_id, price_date, close_adj, split_coef, seq AS source_seq
FROM explode_prices
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY company_id, price_date ORDER BY seq DESC, record_pos DESC) = 1
