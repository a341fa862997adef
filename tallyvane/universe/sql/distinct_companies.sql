-- Each company with a profile.
SELECT DISTINCT company_id FROM companies
