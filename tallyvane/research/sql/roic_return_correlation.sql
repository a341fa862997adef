-- Correlation and least-squares line, per sector and overall.
-- uses: finite_study
SELECT if(grouping(sector_name) = 1, 'market', 'sector') AS grain, sector_name,
       count(*) AS observations,
       CASE WHEN count(DISTINCT roic) > 1 AND count(DISTINCT pct_change_fwd) > 1
            THEN corr(pct_change_fwd, roic) END AS correlation,
       CASE WHEN count(DISTINCT roic) > 1 THEN regr_slope(pct_change_fwd, roic) END AS slope,
       CASE WHEN count(DISTINCT roic) > 1 THEN regr_intercept(pct_change_fwd, roic) END AS intercept
FROM finite_study
GROUP BY ROLLUP (sector_name)
HAVING count(*) > 0
