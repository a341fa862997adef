-- Key items as shares of assets or revenue, held from -1 to 1.
WITH sized AS (
    SELECT *, statement_type || ':' || standardised_name AS item,
           max(value_chosen) FILTER (item = 'bs:Total Assets') OVER report AS assets,
           max(value_chosen) FILTER (item = 'pl:Revenue') OVER report AS revenue
    FROM statement_lines
    WHERE period_type = 'fy' AND value_chosen IS NOT NULL
    WINDOW report AS (PARTITION BY company_id, fiscal_year)
), shares AS (
    SELECT company_id, fiscal_year, item,
           greatest(-1, least(1, value_chosen / if(statement_type = 'bs', assets, revenue))) AS part
    FROM sized
    WHERE assets > 0 AND revenue > 0
)
SELECT company_id, fiscal_year,
       coalesce(max(part) FILTER (item = 'bs:Cash'), 0) AS cash_share,
       coalesce(max(part) FILTER (item = 'bs:Receivables'), 0) AS receivables_share,
       coalesce(max(part) FILTER (item = 'bs:Inventory'), 0) AS inventory_share,
       coalesce(max(part) FILTER (item = 'bs:Plant and Equipment'), 0) AS plant_share,
       coalesce(max(part) FILTER (item = 'bs:Intangibles'), 0) AS intangibles_share,
       coalesce(max(part) FILTER (item = 'bs:Long-Term Debt'), 0) AS debt_share,
       coalesce(max(part) FILTER (item = 'pl:Cost of Sales'), 0) AS cost_share,
       coalesce(max(part) FILTER (item = 'pl:Selling and Admin'), 0) AS admin_share,
       coalesce(max(part) FILTER (item = 'pl:Research'), 0) AS research_share
FROM shares
GROUP BY ALL
