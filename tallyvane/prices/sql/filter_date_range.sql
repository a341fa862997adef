-- The current prices of January 2017.
-- uses: current_prices
SELECT * FROM current_prices WHERE price_date BETWEEN '2017-01-01' AND '2017-01-31'
