-- Each list member's daily return against the mean of the other members'.
-- uses: resolve_tickers, daily_returns
SELECT list_id, company_id, count(*) AS observations,
       CASE WHEN count(DISTINCT rest) > 1 AND count(DISTINCT daily_return) > 1
            THEN corr(daily_return, rest) END AS correlation,
       CASE WHEN count(DISTINCT rest) > 1 THEN regr_slope(daily_return, rest) END AS beta
FROM (
    SELECT *, avg(daily_return) OVER (
               PARTITION BY list_id, price_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS rest
    FROM resolve_tickers JOIN daily_returns USING (company_id)
)
WHERE rest IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 20
