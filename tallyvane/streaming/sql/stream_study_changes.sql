-- How the study of the merged tables differs from that of the stored ones.
-- uses: roic_study_market
SELECT company_id, fiscal_year,
       CASE WHEN a.roic IS NULL THEN 'added' WHEN b.roic IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       a.sector_name AS old_sector, b.sector_name AS new_sector,
       a.roic AS old_roic, b.roic AS new_roic,
       a.pct_change_fwd AS old_return, b.pct_change_fwd AS new_return
FROM roic_study_market a FULL JOIN (${refresh_and_study}) b USING (company_id, fiscal_year)
WHERE change_kind != 'changed'
   OR old_sector IS DISTINCT FROM new_sector
   OR (old_roic != new_roic AND abs(old_roic - new_roic) > 1e-9)
   OR (old_return != new_return AND abs(old_return - new_return) > 1e-9)
