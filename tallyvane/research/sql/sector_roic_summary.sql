-- ROIC by sector and year, with totals.
-- uses: sector_panel
SELECT ['sector_year', 'sector', 'year', 'market'][grouping(sector_name, fiscal_year) + 1] AS grain,
       sector_name, fiscal_year, count(*) AS observations,
       count(DISTINCT company_id) AS company_count,
       sum(ebit) / sum(avg_invested_capital) AS pooled_roic, median(roic) AS median_roic
FROM sector_panel
GROUP BY CUBE (sector_name, fiscal_year)
HAVING count(*) > 0
