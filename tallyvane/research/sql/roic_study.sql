-- The study of the companies that have a profile without a sector.
-- uses: roic_study_market, filter_null_sector
SELECT * FROM roic_study_market SEMI JOIN filter_null_sector USING (company_id)
