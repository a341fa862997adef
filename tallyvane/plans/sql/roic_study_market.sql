-- The rows that pass all three screens.
-- uses: forward_returns
SELECT * FROM forward_returns
WHERE avg_invested_capital > 0 AND roic BETWEEN -1 AND 2 AND pct_change_fwd <= 2
