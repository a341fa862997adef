-- Each company's latest good close on every market day between its first and its last.
-- uses: valid_prices, price_spikes
WITH good AS (
    SELECT * FROM valid_prices ANTI JOIN price_spikes USING (company_id, price_date)
), spans AS (
    SELECT company_id, min(price_date) AS first_day, max(price_date) AS last_day
    FROM good GROUP BY company_id
), wanted AS (
    SELECT company_id, price_date
    FROM spans
    JOIN (SELECT DISTINCT price_date FROM price_quotes) ON price_date BETWEEN first_day AND last_day
)
SELECT w.company_id, w.price_date,
       if(w.price_date - g.price_date <= 35, g.close_adj, NULL) AS close_adj,
       g.price_date AS source_date, CAST(w.price_date - g.price_date AS INT) AS age_days
FROM wanted w ASOF JOIN good g ON w.company_id = g.company_id AND w.price_date >= g.price_date
