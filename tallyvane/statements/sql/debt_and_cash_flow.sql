-- Net debt and free cash flow, and each per unit of positive EBIT.
-- uses: annual_metrics
SELECT *, CASE WHEN ebit > 0 THEN net_debt / ebit END AS debt_to_ebit,
       CASE WHEN ebit > 0 THEN free_cash_flow / ebit END AS cash_conversion
FROM (
    SELECT company_id, fiscal_year,
           max(amount) FILTER (metric = 'ebit') AS ebit,
           max(amount) FILTER (metric = 'net_debt') AS net_debt,
           max(amount) FILTER (metric = 'free_cash_flow') AS free_cash_flow
    FROM annual_metrics
    WHERE metric IN ('ebit', 'net_debt', 'free_cash_flow')
    GROUP BY ALL
)
