-- The profiles that name no sector.
SELECT * FROM companies WHERE sector_name IS NULL
