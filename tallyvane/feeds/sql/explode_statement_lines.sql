-- The item at each place of each statement response.
-- uses: typed_line_records
SELECT seq, record_pos, tid, standardised_name FROM typed_line_records
