-- The first catalog ticker of the company of each statement response.
-- uses: first_listings
SELECT seq, company_id, ticker FROM statement_responses LEFT JOIN first_listings USING (company_id)
