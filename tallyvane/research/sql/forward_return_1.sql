-- The return to the next row.
-- uses: forward_returns
SELECT company_id, fiscal_year, pct_change_fwd FROM forward_returns
