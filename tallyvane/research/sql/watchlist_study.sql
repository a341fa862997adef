-- Each list's rows of the study, ranked.
-- uses: roic_study_market, resolve_tickers
SELECT list_id, company_id, fiscal_year, s.ticker, roic, pct_change_fwd,
       row_number() OVER (PARTITION BY list_id ORDER BY roic DESC, company_id, fiscal_year)
           AS roic_rank
FROM resolve_tickers JOIN roic_study_market s USING (company_id)
