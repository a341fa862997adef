-- Each company's first row in the catalog.
SELECT * FROM ticker_catalog QUALIFY catalog_pos = min(catalog_pos) OVER (PARTITION BY company_id)
