-- Stored and staged lines, matched by column name.
-- uses: scan_table, staged_lines
SELECT * FROM (SELECT * FROM scan_table UNION ALL BY NAME SELECT * FROM staged_lines)
