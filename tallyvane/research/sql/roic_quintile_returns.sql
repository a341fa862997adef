-- The next return of each year's ROIC quintiles.
-- uses: finite_study
SELECT fiscal_year, quintile, count(*) AS observations, avg(roic) AS mean_roic,
       avg(pct_change_fwd) AS mean_return, median(pct_change_fwd) AS median_return
FROM finite_study
GROUP BY ALL
