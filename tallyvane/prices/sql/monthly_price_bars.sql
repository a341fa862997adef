-- Monthly bars with the return on the calendar month before.
-- uses: valid_prices
WITH bars AS (
    SELECT company_id, CAST(date_trunc('month', price_date) AS DATE) AS month_start,
           arg_min(close_adj, price_date) AS first_close, max(close_adj) AS high_close,
           min(close_adj) AS low_close, arg_max(close_adj, price_date) AS last_close,
           count(*) AS price_days
    FROM valid_prices
    GROUP BY ALL
)
SELECT bars.*, bars.last_close / b.last_close - 1 AS monthly_return
FROM bars
LEFT JOIN bars b
    ON b.company_id = bars.company_id AND b.month_start = bars.month_start - INTERVAL 1 MONTH
