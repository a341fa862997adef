-- The company of every stored profile.
SELECT company_id FROM companies
