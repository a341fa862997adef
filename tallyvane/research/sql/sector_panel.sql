-- The ROIC panel's years with positive capital, and the company's latest sector.
-- uses: roic_panel, latest_profiles
SELECT r.*, sector_name
FROM roic_panel r JOIN latest_profiles USING (company_id)
WHERE avg_invested_capital > 0
