-- The rows that pass the return cap.
-- uses: forward_returns
SELECT * FROM forward_returns WHERE pct_change_fwd <= 2
