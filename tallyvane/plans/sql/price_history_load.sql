-- What loading all landed prices does for each known company.
-- uses: winning_prices, current_prices, explode_prices, decoded_responses, distinct_companies
SELECT c.company_id,
       count(*) FILTER (n.source_seq IS NOT NULL AND o.source_seq IS NULL) AS rows_inserted,
       count(*) FILTER (n.source_seq IS NOT NULL AND o.source_seq IS NOT NULL) AS rows_updated,
       (SELECT count(reason) FROM explode_prices e WHERE e.company_id = c.company_id)
           AS elements_rejected,
       (SELECT count(*) FROM decoded_responses r
        WHERE r.company_id = c.company_id AND feed = 'price' AND status <> 'ok')
           AS responses_failed,
       count(price_date) AS rows_after, min(price_date) AS first_date, max(price_date) AS last_date
FROM winning_prices n
FULL JOIN current_prices o USING (company_id, price_date)
RIGHT JOIN distinct_companies c USING (company_id)
GROUP BY c.company_id
