-- ROIC per company and fiscal year.
-- uses: drop_incomplete
SELECT * FROM drop_incomplete
