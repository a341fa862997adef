-- Runs of requested days on which no call was answered.
-- uses: decoded_responses
WITH open_days AS (
    SELECT company_id, asked
    FROM (
        SELECT *, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE)
                      AS asked
        FROM decoded_responses WHERE feed = 'price'
    )
    GROUP BY ALL
    HAVING count(*) FILTER (status = 'ok' OR error_text IN (
        'specified statement was not found for company',
        'no share price data found for company',
        'no share classes found for company')) = 0
)
SELECT company_id, min(asked) AS start_date, max(asked) AS end_date
FROM (
    SELECT *, asked - CAST(row_number() OVER (PARTITION BY company_id ORDER BY asked) AS INT) AS run
    FROM open_days
)
GROUP BY company_id, run
