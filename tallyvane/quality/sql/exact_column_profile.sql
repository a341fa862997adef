-- The profile of every column, with the exact number of distinct values in place of the estimate.
-- uses: invested_capital, ebit, price_at_filing
WITH records AS (
    SELECT 'ticker_catalog' AS relation_name, to_json(t) AS record FROM ticker_catalog t
    UNION ALL SELECT 'companies', to_json(t) FROM companies t
    UNION ALL SELECT 'statement_lines', to_json(t) FROM statement_lines t
    UNION ALL SELECT 'price_quotes', to_json(t) FROM price_quotes t
    UNION ALL SELECT 'filings', to_json(t) FROM filings t
    UNION ALL SELECT 'invested_capital', to_json(t) FROM invested_capital t
    UNION ALL SELECT 'ebit', to_json(t) FROM ebit t
    UNION ALL SELECT 'price_at_filing', to_json(t) FROM price_at_filing t
), named AS (
    SELECT *, unnest(json_keys(record)) AS column_name FROM records
), cells AS (
    SELECT relation_name, column_name, json_type(record -> column_name) = 'VARCHAR' AS is_text,
           if(is_text, record ->> column_name, nullif(record ->> column_name, 'NaN')) AS text,
           if(is_text, NULL, try_cast(text AS DOUBLE)) AS number,
           CASE
               WHEN column_name LIKE '%\_at' ESCAPE '\'
                   THEN timezone('UTC', try_cast(text AS TIMESTAMPTZ))::DATE
               WHEN is_text AND column_name LIKE '%date' THEN try_cast(text AS DATE)
           END AS day
    FROM named
)
SELECT relation_name, column_name, count(text) AS filled_count,
       count(*) - count(text) AS missing_count,
       count(*) FILTER (number = 0 OR text = '0') AS zero_count,
       count(DISTINCT text) AS distinct_estimate,
       min(number) AS min_number, max(number) AS max_number,
       min(day) AS min_date, max(day) AS max_date
FROM cells
GROUP BY relation_name, column_name
