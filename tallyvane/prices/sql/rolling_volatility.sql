-- The annualised deviation of the daily returns of the last 90 days.
-- uses: daily_returns
SELECT company_id, price_date, count(*) OVER recent AS observations,
       CASE WHEN observations >= 20 THEN stddev_samp(daily_return) OVER recent * sqrt(252) END
           AS volatility
FROM daily_returns
WINDOW recent AS (PARTITION BY company_id ORDER BY price_date RANGE INTERVAL 89 DAYS PRECEDING)
