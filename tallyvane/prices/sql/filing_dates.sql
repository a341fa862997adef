-- When each annual report first came out.
SELECT company_id, fiscal_year, min(filing_date) AS filing_date
FROM filings
WHERE filing_date IS NOT NULL
GROUP BY ALL
