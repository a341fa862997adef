-- The latest quote up to each filing date: of those received by then, and of all.
-- uses: filing_dates, clean_quotes
SELECT company_id, fiscal_year, filing_date,
       max(price_date) FILTER (known) AS known_date,
       last(close_adj ORDER BY price_date, seq) FILTER (known) AS known_close,
       max(price_date) AS final_date,
       last(close_adj ORDER BY price_date, seq) AS final_close
FROM (
    SELECT *, epoch(received_at) < epoch(filing_date + 1) AS known
    FROM filing_dates JOIN clean_quotes USING (company_id)
    WHERE price_date <= filing_date
)
GROUP BY ALL
