-- The winning lines as they are stored: with zeros for what is missing.
-- uses: winning_lines
SELECT * REPLACE (
    coalesce(ticker, '0') AS ticker,
    coalesce(standardised_name, '0') AS standardised_name,
    coalesce(item_uid, 0) AS item_uid,
    coalesce(parent_tid, 0) AS parent_tid,
    coalesce(display_level, 0) AS display_level,
    coalesce(check_possible, '0') AS check_possible,
    coalesce(value_assigned, 0) AS value_assigned,
    coalesce(value_calculated, 0) AS value_calculated,
    coalesce(value_chosen, 0) AS value_chosen)
FROM winning_lines
