-- The statement table after all responses.
-- uses: staged_lines
SELECT * FROM staged_lines
