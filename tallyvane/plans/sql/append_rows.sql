-- The stored profiles, and every fresh one.
-- uses: fresh_profiles
SELECT *, false AS appended FROM companies
UNION ALL
SELECT *, true FROM fresh_profiles
