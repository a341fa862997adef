-- The study of the companies that have a profile in the default sector.
-- uses: roic_study_market, filter_sector
SELECT * FROM roic_study_market SEMI JOIN filter_sector USING (company_id)
