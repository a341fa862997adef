-- The rows that pass the capital screen.
-- uses: forward_returns
SELECT * FROM forward_returns WHERE avg_invested_capital > 0
