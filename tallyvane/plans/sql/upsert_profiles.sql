-- One profile per company after the merge.
-- uses: fresh_profiles, latest_profiles
SELECT *, if(company_id IN (SELECT company_id FROM companies), 'updated', 'inserted')
              AS merge_action
FROM fresh_profiles
UNION ALL
SELECT *, 'kept' FROM latest_profiles ANTI JOIN fresh_profiles USING (company_id)
