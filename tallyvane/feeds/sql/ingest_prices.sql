-- The ok price responses of known companies.
-- uses: filter_price_errors
SELECT * FROM filter_price_errors SEMI JOIN companies USING (company_id)
