-- The last delivery for each company and date.
-- uses: clean_quotes
SELECT company_id, price_date, close_adj, split_coef, seq AS source_seq
FROM clean_quotes
QUALIFY seq = max(seq) OVER (PARTITION BY company_id, price_date)
