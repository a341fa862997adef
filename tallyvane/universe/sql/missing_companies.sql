-- Catalog rows whose company has no stored line of a statement type.
SELECT *
FROM (
    SELECT unnest(['bs', 'pl']) AS statement_type, catalog_pos, company_id, ticker
    FROM ticker_catalog
)
ANTI JOIN statement_lines USING (statement_type, company_id)
