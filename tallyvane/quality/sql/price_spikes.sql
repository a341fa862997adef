-- Closes more than four times above or below both neighbours.
-- uses: valid_prices
SELECT *, lag(close_adj) OVER history AS previous_close, lead(close_adj) OVER history AS next_close,
       CASE
           WHEN close_adj > 4 * previous_close AND close_adj > 4 * next_close THEN 'up'
           WHEN 4 * close_adj < previous_close AND 4 * close_adj < next_close THEN 'down'
       END AS direction
FROM valid_prices
WINDOW history AS (PARTITION BY company_id ORDER BY price_date)
QUALIFY direction IS NOT NULL
