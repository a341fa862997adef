-- The companies on each watchlist.
-- uses: first_listings
SELECT w.list_id, c.company_id, f.ticker, count(DISTINCT w.ticker) AS matched_tickers
FROM watchlists w
JOIN ticker_catalog c ON c.ticker = w.ticker
JOIN first_listings f ON f.company_id = c.company_id
GROUP BY ALL
