-- Whether a requested range has no stored quote.
SELECT seq, company_id, start_date, end_date,
       NOT EXISTS (
           SELECT 1 FROM price_quotes q
           WHERE q.company_id = r.company_id AND q.price_date BETWEEN r.start_date AND r.end_date
       ) AS range_is_empty
FROM price_responses r
