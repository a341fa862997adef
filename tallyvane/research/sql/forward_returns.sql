-- The study's rows with their three returns, before any screen.
-- uses: project_study_columns, forward_fill_price
SELECT s.*, nullif(p1 / p0, 'nan') - 1 AS pct_change_fwd,
       nullif(p2 / p0, 'nan') - 1 AS pct_change_fwd2,
       nullif(p3 / p1, 'nan') - 1 AS pct_change_fwd3
FROM project_study_columns s
JOIN (
    SELECT company_id, fiscal_year, if(filled_price = 0, 0, filled_price) AS p0,
           lead(p0, 1) OVER history AS p1, lead(p0, 2) OVER history AS p2,
           lead(p0, 3) OVER history AS p3
    FROM forward_fill_price
    WINDOW history AS (PARTITION BY company_id ORDER BY fiscal_year)
) USING (company_id, fiscal_year)
