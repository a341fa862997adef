-- The study's points per grid cell.
-- uses: finite_study, filter_null_sector
SELECT CAST(floor(roic * 10) AS BIGINT) AS roic_cell,
       CAST(floor(pct_change_fwd * 10) AS BIGINT) AS return_cell, count(*) AS points,
       count(*) FILTER (company_id IN (SELECT company_id FROM filter_null_sector))
           AS no_sector_points
FROM finite_study
GROUP BY roic_cell, return_cell
