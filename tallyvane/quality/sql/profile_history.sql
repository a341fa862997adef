-- Each company's runs of equal ticker, name and sector.
SELECT company_id, CAST(row_number() OVER history AS INT) AS version_no, ticker, company_name,
       sector_name, loaded_at AS valid_from, lead(loaded_at) OVER history AS valid_to
FROM (
    SELECT *, [ticker, company_name, sector_name] AS content
    FROM (SELECT DISTINCT * FROM companies)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY company_id ORDER BY loaded_at)
)
WINDOW history AS (PARTITION BY company_id ORDER BY loaded_at)
