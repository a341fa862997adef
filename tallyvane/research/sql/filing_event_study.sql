-- Mean and cumulative abnormal returns around filings, for rising and for other ROIC.
-- uses: sector_panel, filing_dates, daily_returns, price_spikes
WITH calm AS (
    SELECT * FROM daily_returns r
    WHERE NOT EXISTS (
        SELECT * FROM price_spikes s
        WHERE s.company_id = r.company_id AND s.price_date IN (r.price_date, r.previous_date)
    )
), abnormal AS (
    SELECT company_id, price_date, daily_return - avg(daily_return) OVER same_day AS excess
    FROM calm
    WINDOW same_day AS (PARTITION BY price_date)
    QUALIFY count(*) OVER same_day >= 5
), days AS (
    SELECT price_date, row_number() OVER (ORDER BY price_date) AS number
    FROM (SELECT DISTINCT price_date FROM abnormal)
), reports AS (
    SELECT a.company_id, a.roic > b.roic AS roic_rose,
           (SELECT min(number) FROM days WHERE price_date >= filing_date) AS day_zero
    FROM sector_panel a
    JOIN filing_dates USING (company_id, fiscal_year)
    JOIN sector_panel b ON b.company_id = a.company_id AND b.fiscal_year = a.fiscal_year - 1
    WHERE filing_date >= (SELECT min(price_date) FROM days)
), means AS (
    SELECT roic_rose, CAST(number - day_zero AS INT) AS event_day, count(*) AS observations,
           avg(excess) AS mean_abnormal
    FROM reports JOIN abnormal USING (company_id) JOIN days USING (price_date)
    WHERE number - day_zero BETWEEN -20 AND 60
    GROUP BY ALL
)
SELECT *, sum(mean_abnormal) OVER (PARTITION BY roic_rose ORDER BY event_day) AS cumulative_abnormal
FROM means
