-- Runs of three or more consecutive years with a ROIC of at least 15%.
-- uses: sector_panel
SELECT company_id, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year,
       CAST(count(*) AS INT) AS streak_years, min(roic) AS min_roic, avg(roic) AS mean_roic
FROM (
    SELECT *, fiscal_year - row_number() OVER (PARTITION BY company_id ORDER BY fiscal_year) AS run
    FROM sector_panel
    WHERE roic >= 0.15
)
GROUP BY company_id, run
HAVING count(*) >= 3
