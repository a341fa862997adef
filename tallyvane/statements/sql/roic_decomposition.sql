-- ROIC as margin times turnover, and the return on the capital added in the year.
-- uses: roic_panel, annual_metrics
SELECT p.company_id, p.fiscal_year, p.roic, r.amount AS revenue,
       p.ebit / nullif(r.amount, 0) AS margin,
       r.amount / p.avg_invested_capital AS turnover,
       (p.ebit - b.ebit) / nullif(p.invested_capital - b.invested_capital, 0) AS incremental_roic
FROM roic_panel p
LEFT JOIN annual_metrics r
    ON r.company_id = p.company_id AND r.fiscal_year = p.fiscal_year AND r.metric = 'revenue'
LEFT JOIN roic_panel b
    ON b.company_id = p.company_id AND b.fiscal_year = p.fiscal_year - 1
   AND b.avg_invested_capital > 0
WHERE p.avg_invested_capital > 0
