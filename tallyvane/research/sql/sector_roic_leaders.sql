-- The ten highest ROIC figures of each sector and year.
-- uses: sector_panel
SELECT sector_name, fiscal_year,
       CAST(row_number() OVER (peers ORDER BY roic DESC, company_id) AS INT) AS roic_rank,
       company_id, ticker, roic, count(*) OVER peers AS peer_count,
       median(roic) OVER peers AS peer_median
FROM sector_panel
WHERE roic BETWEEN -1 AND 2
WINDOW peers AS (PARTITION BY sector_name, fiscal_year)
QUALIFY roic_rank <= 10
