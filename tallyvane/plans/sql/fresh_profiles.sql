-- Each company's latest landed profile.
-- uses: ingest_profiles
SELECT * EXCLUDE (seq, fetched_at), fetched_at AS loaded_at
FROM ingest_profiles
QUALIFY seq = max(seq) OVER (PARTITION BY company_id)
