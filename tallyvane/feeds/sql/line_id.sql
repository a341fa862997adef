-- The id of each accepted line.
-- uses: typed_line_records
SELECT seq, record_pos, statement_type, line_id FROM typed_line_records WHERE reason IS NULL
