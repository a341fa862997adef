-- Capital and EBIT by sector and year, over the company-years in all three views.
-- uses: join_capital_ebit, price_at_filing
SELECT sector_name, fiscal_year, count(*) AS company_count,
       sum(invested_capital) AS total_invested_capital, sum(ebit) AS total_ebit
FROM join_capital_ebit JOIN price_at_filing USING (company_id, fiscal_year)
WHERE fiscal_year BETWEEN 2008 AND 2017
GROUP BY ALL
