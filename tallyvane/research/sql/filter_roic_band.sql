-- The rows that lie in the ROIC band.
-- uses: forward_returns
SELECT * FROM forward_returns WHERE roic BETWEEN -1 AND 2
