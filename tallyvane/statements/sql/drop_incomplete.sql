-- The ROIC rows in which no column is missing.
-- uses: roic_ratio
SELECT * FROM roic_ratio WHERE COLUMNS(*) IS NOT NULL
