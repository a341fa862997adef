-- Ten annual balance sheets and income statements for each company in the catalog.
SELECT company_id, fiscal_year, 'fy' AS period_type, unnest(['bs', 'pl']) AS statement_type
FROM (
    SELECT DISTINCT company_id, CAST(unnest(range(2008, 2018)) AS INT) AS fiscal_year
    FROM ticker_catalog
)
