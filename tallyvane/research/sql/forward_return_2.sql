-- The return to the row after next.
-- uses: forward_returns
SELECT company_id, fiscal_year, pct_change_fwd2 FROM forward_returns
