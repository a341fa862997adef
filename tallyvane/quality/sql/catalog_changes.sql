-- The companies that differ between the stored list and the new download.
-- uses: first_listings, ingest_catalog
SELECT company_id,
       CASE
           WHEN o.catalog_pos IS NULL THEN 'added'
           WHEN n.source_seq IS NULL THEN 'removed'
           WHEN o.ticker IS DISTINCT FROM n.ticker THEN 'ticker_changed'
           WHEN o.company_name IS DISTINCT FROM n.company_name THEN 'name_changed'
       END AS change_kind,
       o.ticker AS old_ticker, n.ticker AS new_ticker,
       o.company_name AS old_name, n.company_name AS new_name
FROM first_listings o FULL JOIN ingest_catalog n USING (company_id)
WHERE change_kind IS NOT NULL
