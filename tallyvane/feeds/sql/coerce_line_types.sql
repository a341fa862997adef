-- Each landed line in the stored types.
-- uses: typed_line_records
SELECT seq, record_pos, tid, standardised_name, item_uid, parent_tid, display_level,
       check_possible, value_assigned, value_calculated, value_chosen, reason
FROM typed_line_records
