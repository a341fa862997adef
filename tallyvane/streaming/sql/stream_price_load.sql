-- The price table after all responses.
-- uses: winning_prices
SELECT * FROM winning_prices
