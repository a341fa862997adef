-- The unusable responses, each with its reason.
-- uses: decoded_responses
SELECT feed, seq, company_id,
       CASE
           WHEN status = 'ok' THEN 'unknown_statement_type'
           WHEN status <> 'error' THEN status
           WHEN error_text = 'specified statement was not found for company'
               THEN 'statement_not_found'
           WHEN error_text = 'no share price data found for company' THEN 'no_price_data'
           WHEN error_text = 'no share classes found for company' THEN 'no_share_classes'
           ELSE 'other_error'
       END AS reason,
       error_text
FROM decoded_responses
WHERE status <> 'ok' OR statement_type NOT IN ('bs', 'pl', 'cf')
