-- Weekly bars of the quotes that came at most seven days after their date.
SELECT company_id, CAST(date_trunc('week', price_date) AS DATE) AS week_start,
       arg_min(close_adj, price_date) AS first_close, max(close_adj) AS high_close,
       min(close_adj) AS low_close, arg_max(close_adj, price_date) AS last_close,
       count(*) AS price_days
FROM (
    SELECT * FROM price_quotes
    WHERE epoch(received_at) < epoch(price_date + 8)
    QUALIFY seq = max(seq) OVER (PARTITION BY company_id, price_date)
)
WHERE isfinite(close_adj) AND close_adj > 0
GROUP BY ALL
