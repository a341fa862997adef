-- The market days strictly between two successive valid prices.
-- uses: valid_prices
SELECT company_id, min(d.price_date) AS gap_start, max(d.price_date) AS gap_end,
       count(*) AS missing_days
FROM (
    SELECT company_id, price_date AS resumed,
           lag(price_date) OVER (PARTITION BY company_id ORDER BY price_date) AS paused
    FROM valid_prices
    QUALIFY resumed - paused > 1
)
JOIN (SELECT DISTINCT price_date FROM price_quotes) d
    ON d.price_date > paused AND d.price_date < resumed
GROUP BY company_id, resumed
