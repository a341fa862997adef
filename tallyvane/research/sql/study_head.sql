-- The first five rows after the capital screen, with the size of the whole.
-- uses: head_rows, filter_positive_capital
SELECT company_id, ticker, fiscal_year, avg_invested_capital, roic, pct_change_fwd,
       (SELECT count(*) FROM filter_positive_capital) AS total_rows
FROM head_rows
