-- Monthly returns and growth of five portfolios sorted on published ROIC.
-- uses: point_in_time_roic, monthly_price_bars
WITH month_ends AS (
    SELECT *, last_day(price_date) + 1 AS month_start
    FROM point_in_time_roic
    QUALIFY price_date = max(price_date) OVER (PARTITION BY company_id, month_start)
), held AS (
    SELECT company_id, month_start,
           CAST(1 + 5 * (row_number() OVER (whole_month ORDER BY roic, company_id) - 1)
                    // count(*) OVER whole_month AS INT) AS quintile
    FROM month_ends
    WHERE avg_invested_capital > 0 AND age_days <= 550
    WINDOW whole_month AS (PARTITION BY month_start)
), months AS (
    SELECT month_start, quintile, count(*) AS holdings,
           avg(coalesce(monthly_return, 0)) AS portfolio_return
    FROM held LEFT JOIN monthly_price_bars USING (company_id, month_start)
    WHERE month_start <= (SELECT max(month_start) FROM monthly_price_bars)
    GROUP BY ALL
)
SELECT *, product(1 + portfolio_return) OVER (PARTITION BY quintile ORDER BY month_start) AS growth
FROM months
