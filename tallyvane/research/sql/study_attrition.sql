-- The first step of the study that each company-year does not pass.
-- uses: invested_capital, ebit, roic_ratio, filing_dates, forward_returns
SELECT company_id, fiscal_year,
       CASE
           WHEN c.invested_capital IS NULL THEN 'no_capital'
           WHEN e.ebit IS NULL THEN 'no_ebit'
           WHEN r.avg_invested_capital IS NULL THEN 'first_year'
           WHEN r.roic IS NULL THEN 'zero_over_zero'
           WHEN r.ticker IS NULL THEN 'no_ticker'
           WHEN f.filing_date IS NULL THEN 'not_filed'
           WHEN s.roic IS NULL THEN 'no_price'
           WHEN s.avg_invested_capital <= 0 THEN 'capital_not_positive'
           WHEN s.roic NOT BETWEEN -1 AND 2 THEN 'roic_outside_band'
           WHEN s.pct_change_fwd IS NULL THEN 'no_next_return'
           WHEN s.pct_change_fwd > 2 THEN 'return_above_cap'
           ELSE 'kept'
       END AS outcome
FROM invested_capital c
FULL JOIN ebit e USING (company_id, fiscal_year)
LEFT JOIN roic_ratio r USING (company_id, fiscal_year)
LEFT JOIN filing_dates f USING (company_id, fiscal_year)
LEFT JOIN forward_returns s USING (company_id, fiscal_year)
