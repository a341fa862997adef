-- The quotes that differ from the one just before for the same company and date.
-- uses: clean_quotes
SELECT seq, company_id, price_date,
       row_number() OVER (PARTITION BY company_id, price_date ORDER BY seq) AS revision_no,
       old_close, close_adj AS new_close, old_split, split_coef AS new_split
FROM (
    SELECT *, lag(close_adj) OVER history AS old_close, lag(split_coef) OVER history AS old_split
    FROM clean_quotes
    WINDOW history AS (PARTITION BY company_id, price_date ORDER BY seq)
    QUALIFY row_number() OVER history > 1
)
WHERE old_close IS DISTINCT FROM close_adj OR old_split IS DISTINCT FROM split_coef
