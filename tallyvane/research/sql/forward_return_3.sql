-- The return from the next row to the third ahead.
-- uses: forward_returns
SELECT company_id, fiscal_year, pct_change_fwd3 FROM forward_returns
