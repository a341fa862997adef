-- The Kaplan-Meier curve of staying listed, per ROIC quintile at a company's first report.
-- uses: sector_panel, filing_dates, valid_prices
WITH placed AS (
    SELECT company_id, fiscal_year,
           CAST(1 + 5 * (row_number() OVER (whole_year ORDER BY roic, company_id) - 1)
                    // count(*) OVER whole_year AS INT) AS quintile
    FROM sector_panel
    WINDOW whole_year AS (PARTITION BY fiscal_year)
), ends AS (
    SELECT company_id, max(price_date) AS last_day,
           (SELECT max(price_date) FROM valid_prices) - last_day > 365 AS is_delisted
    FROM valid_prices GROUP BY company_id
), entries AS (
    SELECT quintile, CAST(last_day - filing_date AS INT) AS duration_days, is_delisted
    FROM placed JOIN filing_dates USING (company_id, fiscal_year) JOIN ends USING (company_id)
    WHERE filing_date <= last_day
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY fiscal_year) = 1
), counted AS (
    SELECT quintile, duration_days,
           (SELECT count(*) FROM entries later
            WHERE later.quintile = e.quintile AND later.duration_days >= e.duration_days) AS at_risk,
           count(*) FILTER (is_delisted) AS delisted, count(*) FILTER (NOT is_delisted) AS censored
    FROM entries e
    GROUP BY quintile, duration_days
)
SELECT *, product(1 - delisted / at_risk) OVER (PARTITION BY quintile ORDER BY duration_days)
              AS survival
FROM counted
