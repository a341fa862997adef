-- The accepted line that counts for each key, with its catalog ticker and its nulls.
-- uses: typed_line_records, first_listings
SELECT statement_type, company_id, fiscal_year, period_type, tid, line_id, ticker,
       standardised_name, item_uid, parent_tid, display_level, check_possible,
       value_assigned, value_calculated, value_chosen, seq AS source_seq
FROM typed_line_records LEFT JOIN first_listings USING (company_id)
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY statement_type, company_id, fiscal_year, period_type, tid
    ORDER BY seq DESC, record_pos DESC) = 1
