-- The stored profiles, and a fresh one for each of them.
-- uses: fresh_profiles
SELECT *, false AS appended FROM companies
UNION ALL
SELECT f.*, true FROM companies JOIN fresh_profiles f USING (company_id)
