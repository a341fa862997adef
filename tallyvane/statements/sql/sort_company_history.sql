-- The rows of invested capital; the query adds only their layout.
-- uses: invested_capital
SELECT * FROM invested_capital
