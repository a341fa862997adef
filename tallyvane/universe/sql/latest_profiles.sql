-- Each company's most recently loaded profile.
SELECT * FROM companies
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY loaded_at DESC) = 1
