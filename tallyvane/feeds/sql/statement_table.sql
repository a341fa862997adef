-- The lines, as sent, of the annual statements of every company on a watchlist.
-- uses: typed_line_records, ingest_statements, resolve_tickers, first_listings
SELECT statement_type, company_id, fiscal_year, period_type, record_pos AS line_pos, ticker,
       line_id, tid, standardised_name, item_uid, parent_tid, display_level, check_possible,
       try_cast(regexp_extract(record ->> 'valueAssigned', '^-?\d+(\.\d+)?$') AS DOUBLE)
           AS value_assigned,
       try_cast(regexp_extract(record ->> 'valueCalculated', '^-?\d+(\.\d+)?$') AS DOUBLE)
           AS value_calculated,
       try_cast(regexp_extract(record ->> 'valueChosen', '^-?\d+(\.\d+)?$') AS DOUBLE)
           AS value_chosen
FROM typed_line_records LEFT JOIN first_listings USING (company_id)
WHERE tid IS NOT NULL
  AND seq IN (SELECT seq FROM ingest_statements)
  AND company_id IN (SELECT company_id FROM resolve_tickers)
