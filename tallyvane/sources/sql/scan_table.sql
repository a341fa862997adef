-- The stored statement lines, whole.
SELECT statement_type, company_id, fiscal_year, period_type, tid, line_id, ticker,
       standardised_name, item_uid, parent_tid, display_level, check_possible,
       value_assigned, value_calculated, value_chosen
FROM statement_lines
