-- The price table after all deliveries.
-- uses: current_prices
SELECT * FROM current_prices
