-- Moves between ROIC quintiles over one, three and five years.
-- uses: sector_panel
WITH placed AS (
    SELECT company_id, fiscal_year,
           CAST(1 + 5 * (row_number() OVER (whole_year ORDER BY roic, company_id) - 1)
                    // count(*) OVER whole_year AS INT) AS quintile
    FROM sector_panel
    WINDOW whole_year AS (PARTITION BY fiscal_year)
), counted AS (
    SELECT years_ahead, a.quintile AS from_quintile, coalesce(b.quintile, 0) AS to_quintile,
           count(*) AS moves
    FROM (SELECT *, unnest([1, 3, 5]) AS years_ahead FROM placed) a
    LEFT JOIN placed b
        ON b.company_id = a.company_id AND b.fiscal_year = a.fiscal_year + years_ahead
    WHERE a.fiscal_year + years_ahead <= (SELECT max(fiscal_year) FROM placed)
    GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY years_ahead, from_quintile) AS share FROM counted
