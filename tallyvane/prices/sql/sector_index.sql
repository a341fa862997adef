-- The compounded mean monthly return of each sector.
-- uses: monthly_price_bars, latest_profiles
SELECT *, 100 * product(1 + sector_return) OVER (PARTITION BY sector_name ORDER BY month_start)
              AS index_level
FROM (
    SELECT sector_name, month_start, count(*) AS members, avg(monthly_return) AS sector_return
    FROM monthly_price_bars JOIN latest_profiles USING (company_id)
    WHERE monthly_return IS NOT NULL
    GROUP BY ALL
)
