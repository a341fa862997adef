-- Each company's yearly line of its daily return on the market's.
-- uses: daily_returns
SELECT company_id, CAST(year(price_date) AS INT) AS price_year, count(*) AS observations,
       regr_intercept(daily_return, market) AS alpha, regr_slope(daily_return, market) AS beta,
       CASE WHEN count(DISTINCT daily_return) > 1 THEN corr(daily_return, market) ^ 2 END
           AS r_squared
FROM (
    SELECT *, avg(daily_return) OVER (PARTITION BY price_date) AS market
    FROM daily_returns
    QUALIFY count(*) OVER (PARTITION BY price_date) >= 5
)
GROUP BY ALL
HAVING count(*) >= 20 AND count(DISTINCT market) > 1
