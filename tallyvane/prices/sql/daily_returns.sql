-- The change from the previous valid price, if that is at most five days older.
-- uses: valid_prices
SELECT company_id, price_date, lag(price_date) OVER history AS previous_date, close_adj,
       close_adj / lag(close_adj) OVER history - 1 AS daily_return
FROM valid_prices
WINDOW history AS (PARTITION BY company_id ORDER BY price_date)
QUALIFY price_date - previous_date <= 5
