-- The catalog table after a load.
-- uses: ingest_catalog
SELECT * FROM ingest_catalog
