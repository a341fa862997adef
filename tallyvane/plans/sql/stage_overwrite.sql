-- The stage table after it is filled.
-- uses: staged_lines
SELECT * FROM staged_lines
