-- Each distinct quote once.
-- uses: clean_quotes
SELECT DISTINCT company_id, price_date, close_adj, split_coef FROM clean_quotes
