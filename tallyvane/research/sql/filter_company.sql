-- The study of the companies on any watchlist.
-- uses: roic_study_market, resolve_tickers
SELECT * FROM roic_study_market SEMI JOIN resolve_tickers USING (company_id)
