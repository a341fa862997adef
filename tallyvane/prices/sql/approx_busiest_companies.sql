-- The ten companies with the most quotes.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, company_id) AS INT) AS busy_rank,
       company_id, count(*) AS quotes_estimate,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total_quotes
FROM price_quotes
GROUP BY company_id
QUALIFY busy_rank <= 10
