-- Two studies in one table.
-- uses: roic_study, roic_study_sector
SELECT *, 'no sector' AS cohort FROM roic_study
UNION ALL
SELECT *, 'Oil & Gas - E&P' FROM roic_study_sector
