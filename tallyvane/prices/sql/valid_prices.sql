-- The current prices with a usable close.
-- uses: current_prices
SELECT company_id, price_date, close_adj
FROM current_prices
WHERE isfinite(close_adj) AND close_adj > 0
