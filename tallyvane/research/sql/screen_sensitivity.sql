-- The finding under nine pairs of limits.
-- uses: forward_returns
SELECT roic_max, return_cap, count(roic) AS observations, avg(pct_change_fwd) AS mean_return,
       CASE WHEN count(DISTINCT roic) > 1 AND count(DISTINCT pct_change_fwd) > 1
            THEN corr(roic, pct_change_fwd) END AS correlation
FROM (
    SELECT *, CAST(unnest([1, 2, 5]) AS DOUBLE) AS return_cap
    FROM (SELECT CAST(unnest([0.5, 1, 2]) AS DOUBLE) AS roic_max)
)
LEFT JOIN forward_returns
    ON avg_invested_capital > 0 AND roic BETWEEN -1 AND roic_max
   AND isfinite(pct_change_fwd) AND pct_change_fwd <= return_cap
GROUP BY ALL
