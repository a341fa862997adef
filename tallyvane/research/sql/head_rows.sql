-- The first five rows after the capital screen.
-- uses: filter_positive_capital
SELECT * FROM filter_positive_capital ORDER BY company_id, fiscal_year LIMIT 5
