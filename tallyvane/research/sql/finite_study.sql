-- The study's rows with a finite next return, and their ROIC quintile within the year.
-- uses: roic_study_market
SELECT *, CAST(1 + 5 * (row_number() OVER (whole_year ORDER BY roic, company_id) - 1)
                   // count(*) OVER whole_year AS INT) AS quintile
FROM roic_study_market
WHERE isfinite(pct_change_fwd)
WINDOW whole_year AS (PARTITION BY fiscal_year)
