-- The ROIC panel of the merged lines.
-- uses: statement_refresh
WITH statement_lines AS (SELECT * FROM statement_refresh)
SELECT * FROM (${roic_panel})
