-- The profiles that name the default sector.
SELECT * FROM companies WHERE sector_name = 'Oil & Gas - E&P'
