-- When each half of a company-year first arrived.
-- uses: decoded_responses
SELECT company_id, fiscal_year,
       min(fetched_at) FILTER (statement_type = 'bs') AS bs_at,
       min(fetched_at) FILTER (statement_type = 'pl') AS pl_at,
       CASE WHEN bs_at > pl_at THEN bs_at WHEN bs_at <= pl_at THEN pl_at END AS complete_at,
       CASE WHEN bs_at IS NULL THEN 'bs' WHEN pl_at IS NULL THEN 'pl' END AS waiting_for
FROM decoded_responses
WHERE status = 'ok' AND len(records) > 0 AND period_type = 'fy' AND statement_type IN ('bs', 'pl')
GROUP BY company_id, fiscal_year
