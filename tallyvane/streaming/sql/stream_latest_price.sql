-- Each company's quote with the greatest date, then the highest seq.
-- uses: clean_quotes
SELECT company_id, price_date, close_adj, seq AS source_seq,
       count(*) OVER (PARTITION BY company_id) AS quotes_seen
FROM clean_quotes
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY price_date DESC, seq DESC) = 1
